-- uses: crop_report_cells
SELECT *, trim(municipio_original[:-5], E' \t') AS municipio, municipio_original[-3:-2] AS uf,
       (arquivo, linha) AS place
FROM crop_report_cells
WHERE valor IS NOT NULL AND municipio_original SIMILAR TO '.*\([A-Z]{2}\)'
