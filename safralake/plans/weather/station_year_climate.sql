SELECT codigo_wmo, year(data)::INT AS ano,
       coalesce(sum(precipitacao_total_mm), 0) AS precipitacao_anual_mm,
       avg(temperatura_media_c) AS temperatura_media_anual_c,
       avg(temperatura_maxima_c) AS temperatura_maxima_media_c,
       avg(temperatura_minima_c) AS temperatura_minima_media_c,
       avg(umidade_media_pct) AS umidade_media_anual_pct,
       coalesce(sum(radiacao_total_mj_m2), 0) AS radiacao_anual_mj_m2,
       max(rajada_maxima_ms) AS rajada_maxima_anual_ms,
       avg(velocidade_vento_media_ms) AS velocidade_vento_media_anual_ms,
       count(*) FILTER (choveu = 'sim') AS dias_com_chuva,
       count(*) FILTER (chuva_forte = 'sim') AS dias_chuva_forte,
       count(*) FILTER (temperatura_extrema_alta = 'sim') AS dias_calor_extremo,
       count(*) FILTER (temperatura_extrema_baixa = 'sim') AS dias_frio_extremo,
       count(*) FILTER (ventania_extrema = 'sim') AS dias_ventania_extrema,
       count(*) FILTER (vento_forte = 'sim') AS dias_vento_forte,
       count(*) FILTER (umidade_muito_alta = 'sim') AS dias_umidade_muito_alta,
       count(*) FILTER (umidade_baixa = 'sim') AS dias_umidade_baixa,
       avg(completude_pct) AS completude_media_pct, count(*) AS dias_observados
FROM weather_daily
WHERE codigo_wmo IS NOT NULL AND data IS NOT NULL
GROUP BY ALL
