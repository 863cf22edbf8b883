SELECT column_name, value, count(*) AS row_count
FROM weather_daily UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    choveu, chuva_forte, temperatura_extrema_alta, temperatura_extrema_baixa, ventania_extrema,
    vento_forte, umidade_muito_alta, umidade_baixa, classe_chuva, classe_vento, status_dados))
GROUP BY ALL
