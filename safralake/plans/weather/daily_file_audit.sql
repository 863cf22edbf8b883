-- uses: daily_file_lines
WITH files AS (
    SELECT *, lines[1] AS header,
           (SELECT lines[1] FROM daily_file_lines WHERE len(lines) > 0 ORDER BY caminho LIMIT 1)
               AS expected
    FROM daily_file_lines
), compared AS (
    SELECT *, list_sort(list_distinct([n FOR n IN expected IF n NOT IN header])) AS missing,
           list_sort(list_distinct([n FOR n IN header IF n NOT IN expected])) AS extra
    FROM files
)
SELECT caminho, split_part(caminho, '/', 1) AS folder, size_bytes,
       greatest(len(lines) - 1, 0) AS data_rows, coalesce(len(header), 0)::INT AS column_count,
       CASE WHEN header IS NULL THEN 'unreadable' WHEN header = expected THEN 'ok' ELSE 'drift' END
           AS status,
       if(header IS NULL, NULL, coalesce(array_to_string(missing, ','), '')) AS missing_columns,
       if(header IS NULL, NULL, coalesce(array_to_string(extra, ','), '')) AS extra_columns
FROM compared
