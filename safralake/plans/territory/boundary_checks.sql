SELECT sigla_uf AS uf, count(*) AS row_count, count(DISTINCT cd_mun) AS municipalities,
       row_count - municipalities AS duplicate_codes, count(*) - count(points) AS null_geometries,
       count(*) FILTER (len(points) = 0) AS empty_geometries,
       coalesce(sum(len(points)), 0)::BIGINT AS vertices,
       min(list_min([p[1] FOR p IN points])) AS min_longitude,
       max(list_max([p[1] FOR p IN points])) AS max_longitude,
       min(list_min([p[2] FOR p IN points])) AS min_latitude,
       max(list_max([p[2] FOR p IN points])) AS max_latitude
FROM (SELECT *, flatten(flatten(geometry)) AS points FROM municipal_boundaries)
WHERE sigla_uf IN ('DF', 'GO', 'MS', 'MT', 'PR', 'RS', 'SC')
GROUP BY sigla_uf
