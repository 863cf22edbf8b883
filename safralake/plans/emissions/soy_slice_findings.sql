-- uses: full_soy_slice
SELECT 'uncaptured_rows' AS finding, NULL::INT AS ano, fonte_metodologia, estado, municipio, bioma,
       categoria_emissora, count(*) AS cases
FROM full_soy_slice WHERE uncaptured GROUP BY ALL
UNION ALL BY NAME
SELECT 'negative_cells' AS finding, (2018 + n)::INT AS ano, count(*) FILTER (tonnes[n] < 0) AS cases
FROM full_soy_slice, range(1, 7) AS years(n) GROUP BY ALL
UNION ALL BY NAME
SELECT 'repeated_rows' AS finding, count(*) - count(DISTINCT full_soy_slice) AS cases
FROM full_soy_slice
