WITH spans AS (
    SELECT codigo_wmo, count(DISTINCT (latitude, longitude)) AS positions,
           max(latitude) - min(latitude) AS delta_lat, max(longitude) - min(longitude) AS delta_lon,
           delta_lat + delta_lon AS delta_total
    FROM weather_daily
    WHERE COLUMNS(['codigo_wmo', 'latitude', 'longitude']) IS NOT NULL
    GROUP BY codigo_wmo
)
SELECT row_number() OVER (ORDER BY delta_total DESC, codigo_wmo)::INT AS position, *
FROM spans
WHERE positions > 1
QUALIFY position <= 10
