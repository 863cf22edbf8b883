SELECT level, if(level = 'year', year(data)::INT, NULL) AS ano, if(level = 'state', uf, NULL) AS uf,
       count(*) AS registros, count(DISTINCT codigo_wmo) AS estacoes,
       count(*) FILTER (precipitacao_total_mm > 0) AS chuva_positiva,
       max(precipitacao_total_mm) AS precipitacao_max_mm,
       avg(precipitacao_total_mm) AS precipitacao_media_mm
FROM weather_daily, (VALUES ('year'), ('state')) AS levels(level)
WHERE if(level = 'year', data IS NOT NULL, weather_daily.uf IS NOT NULL)
GROUP BY ALL
