-- uses: stream_current_readings
SELECT grain, codigo_wmo, date_trunc(grain, data)::DATE AS period_start, count(*) AS hours,
       count(*) FILTER (precipitacao_mm > 0) AS rain_hours, sum(precipitacao_mm) AS precipitacao_mm,
       avg(temperatura_c) AS temperatura_media_c, max(temperatura_c) AS temperatura_maxima_c,
       min(temperatura_c) AS temperatura_minima_c, avg(umidade_pct) AS umidade_media_pct
FROM stream_current_readings, (VALUES ('day'), ('month'), ('year')) AS grains(grain)
GROUP BY ALL
