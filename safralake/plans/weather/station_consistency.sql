-- uses: positions_on_map
SELECT codigo_wmo,
       count(DISTINCT (latitude, longitude)) FILTER (latitude + longitude IS NOT NULL) AS positions,
       count(DISTINCT (uf, regiao)) FILTER (uf || regiao IS NOT NULL) AS territories,
       count(DISTINCT codigo_ibge) AS municipalities
FROM weather_daily LEFT JOIN positions_on_map USING (latitude, longitude)
WHERE codigo_wmo IS NOT NULL
GROUP BY codigo_wmo
HAVING positions > 1 OR territories > 1 OR municipalities > 1
