-- Every report line split at the semicolons outside quotes, each field trimmed.
SELECT arquivo, linha, line,
       [trim(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, E' \t\r')
        FOR f IN regexp_extract_all(';' || line, ';("(?:[^"]|"")*"|[^;]*)', 1)] AS fields
FROM (SELECT arquivo, linha, ltrim(texto, chr(65279)) AS line FROM crop_report)
