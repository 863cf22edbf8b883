SELECT codigo_wmo, year(data)::INT AS ano, uf, regiao, median(latitude) AS latitude,
       median(longitude) AS longitude, count(*) AS dias_registrados, min(data) AS primeira_data,
       max(data) AS ultima_data
FROM weather_daily
WHERE COLUMNS(['codigo_wmo', 'data', 'uf', 'regiao']) IS NOT NULL
GROUP BY ALL
