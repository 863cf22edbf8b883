-- uses: study_outlines, station_year_positions
-- Every recorded or median position against every edge of every outline.
WITH points AS (
    SELECT longitude AS x, latitude AS y FROM weather_daily
    UNION SELECT longitude, latitude FROM station_year_positions
), rings AS (
    SELECT cd_mun, nm_mun, sigla_uf, unnest(flatten(geometry)) AS ring FROM study_outlines
), edges AS (
    SELECT cd_mun, nm_mun, sigla_uf, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings)
)
SELECT x AS longitude, y AS latitude,
       cd_mun AS codigo_ibge, nm_mun AS municipio, sigla_uf AS uf_ibge
FROM points JOIN edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
GROUP BY x, y, cd_mun, nm_mun, sigla_uf
HAVING count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (y - y1) / (y2 - y1) * (x2 - x1)) % 2 = 1
   AND NOT bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
                   AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
