SELECT row_number() OVER (ORDER BY precipitacao_total_mm DESC, codigo_wmo, data, uf, choveu,
                                   chuva_forte, completude_pct, status_dados)::INT AS position,
       codigo_wmo, data, uf, precipitacao_total_mm,
       choveu, chuva_forte, completude_pct, status_dados
FROM weather_daily
WHERE precipitacao_total_mm IS NOT NULL
QUALIFY position <= 20
