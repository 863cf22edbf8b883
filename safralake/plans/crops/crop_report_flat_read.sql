-- uses: report_fields
SELECT arquivo, linha, nullif(fields[1], '') AS codigo_ibge, nullif(fields[2], '') AS municipio,
       (2018 + slot // 2)::INT AS ano, ['cana', 'soja'][slot % 2 + 1] AS cultura,
       if(cell SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', cell::DOUBLE, NULL) AS valor
FROM (SELECT *, replace(fields[slot + 3], ',', '.') AS cell
      FROM report_fields, range(14) AS slots(slot))
WHERE linha >= 5 AND regexp_matches(line, '\S')
