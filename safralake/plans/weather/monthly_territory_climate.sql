-- uses: municipality_dimension, station_year_locations
WITH days AS (
    SELECT *, year(data)::INT AS ano FROM weather_daily WHERE codigo_wmo IS NOT NULL
), readings AS (
    FROM (SELECT codigo_wmo, ano, month(data)::INT AS mes, sum(precipitacao_total_mm) AS rain,
                 avg(temperatura_media_c) AS temperature, avg(umidade_media_pct) AS humidity
          FROM days GROUP BY ALL)
    UNPIVOT (reading FOR variable IN (rain, temperature, humidity))
), distances AS (
    SELECT codigo_ibge, codigo_wmo, ano,
           2 * 6371 * asin(sqrt(least(1, sin(radians(y - latitude) / 2) ^ 2 + cos(radians(y))
               * cos(radians(latitude)) * sin(radians(x - longitude) / 2) ^ 2))) AS km
    FROM municipality_dimension
    JOIN (SELECT codigo_wmo, ano, median(longitude) AS x, median(latitude) AS y
          FROM days GROUP BY ALL) ON y BETWEEN latitude - 3 AND latitude + 3
    WHERE km <= 300
), estimated AS (
    SELECT codigo_ibge, ano, mes, variable,
           if(min(km) = 0, arg_min(reading, place), sum(reading / km ^ 2) / sum(1 / km ^ 2)) AS guess
    FROM (SELECT *, row_number() OVER (PARTITION BY codigo_ibge, ano, mes, variable
                                       ORDER BY km, codigo_wmo) AS place
          FROM distances JOIN readings USING (codigo_wmo, ano) QUALIFY place <= 5)
    GROUP BY ALL
), observed AS (
    SELECT codigo_ibge, ano, mes, variable, avg(reading) AS seen
    FROM (SELECT DISTINCT try_cast(codigo_ibge AS INT) AS codigo_ibge, codigo_wmo, ano
          FROM station_year_locations WHERE qualidade_geografica = 'ok')
    JOIN readings USING (codigo_wmo, ano)
    GROUP BY ALL
), chosen AS (
    SELECT *, coalesce(seen, guess) AS value,
           CASE WHEN seen IS NOT NULL THEN 'observado' WHEN guess IS NOT NULL THEN 'interpolado' END
               AS origin
    FROM (SELECT codigo_ibge, uf, (2019 + n // 12)::INT AS ano, (1 + n % 12)::INT AS mes,
                 unnest(['rain', 'temperature', 'humidity']) AS variable
          FROM (SELECT *, unnest(range(72)) AS n FROM municipality_dimension))
    LEFT JOIN observed USING (codigo_ibge, ano, mes, variable)
    LEFT JOIN estimated USING (codigo_ibge, ano, mes, variable)
)
SELECT level, place, ano, mes,
       avg(value) FILTER (variable = 'rain') AS precipitacao_mm,
       max(origin) FILTER (variable = 'rain') AS origem_precipitacao,
       avg(value) FILTER (variable = 'temperature') AS temperatura_c,
       max(origin) FILTER (variable = 'temperature') AS origem_temperatura,
       avg(value) FILTER (variable = 'humidity') AS umidade_pct,
       max(origin) FILTER (variable = 'humidity') AS origem_umidade
FROM (SELECT 'municipality' AS level, codigo_ibge::VARCHAR AS place, * FROM chosen
      UNION ALL SELECT 'state', uf, * REPLACE (NULL AS origin) FROM chosen)
GROUP BY ALL
