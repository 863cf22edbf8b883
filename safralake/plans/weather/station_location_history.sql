-- uses: station_consistency, positions_on_map
WITH stays AS (
    SELECT codigo_wmo, uf, regiao, latitude, longitude, min(data) AS primeira_data,
           max(data) AS ultima_data, count(data) AS quantidade_dias,
           avg(completude_pct) AS completude_media_pct
    FROM weather_daily
    WHERE COLUMNS(['uf', 'regiao', 'latitude', 'longitude']) IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (uf_ibge)
FROM stays LEFT JOIN positions_on_map USING (latitude, longitude)
WHERE codigo_wmo IN (SELECT codigo_wmo FROM station_consistency WHERE municipalities > 1)
