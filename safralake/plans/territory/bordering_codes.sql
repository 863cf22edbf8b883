-- Both directions of every pair of outlines that share two or more vertices.
WITH corners AS (
    SELECT DISTINCT cd_mun, unnest(flatten(flatten(geometry))) AS vertex FROM municipal_boundaries
)
SELECT a.cd_mun AS here, b.cd_mun AS there
FROM corners AS a JOIN corners AS b USING (vertex)
WHERE here <> there
GROUP BY here, there
HAVING count(*) >= 2
