-- uses: named_places, municipality_dimension
WITH observed AS (
    SELECT source, code::INT AS codigo_ibge FROM named_places
), expected AS (
    SELECT unnest(['boundaries', 'crops', 'soil', 'cover']) AS source, codigo_ibge
    FROM municipality_dimension
)
SELECT *, 'missing' AS finding FROM (FROM expected EXCEPT FROM observed)
UNION ALL
SELECT *, 'unexpected' FROM (FROM observed EXCEPT FROM expected)
