-- uses: full_soy_slice
SELECT * EXCLUDE (cells, tonnes, uncaptured), tonnes[1] AS y2019, tonnes[2] AS y2020,
       tonnes[3] AS y2021, tonnes[4] AS y2022, tonnes[5] AS y2023, tonnes[6] AS y2024
FROM full_soy_slice
WHERE NOT uncaptured
