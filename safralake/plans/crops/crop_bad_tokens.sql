-- uses: crop_report_cells
SELECT cultura, ano, valor_texto AS token,
       row_number() OVER (PARTITION BY cultura, ano ORDER BY min((arquivo, linha)))::INT
           AS position,
       count(*) AS occurrences
FROM crop_report_cells
WHERE valor IS NULL AND valor_texto NOT IN ('', '-')
GROUP BY cultura, ano, valor_texto
QUALIFY position <= 20
