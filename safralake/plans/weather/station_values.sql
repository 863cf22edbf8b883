-- One row per station, study year and variable that has readings.
SELECT *
FROM (SELECT codigo_wmo, year(data)::INT AS ano, median(latitude) AS latitude,
             median(longitude) AS longitude, sum(precipitacao_total_mm) AS precipitacao,
             avg(temperatura_media_c) AS temperatura, avg(umidade_media_pct) AS umidade
      FROM weather_daily
      WHERE codigo_wmo IS NOT NULL AND year(data) BETWEEN 2019 AND 2024
      GROUP BY ALL)
     UNPIVOT (valor FOR variavel IN (precipitacao, temperatura, umidade))
