-- The non-blank lines of each daily file, each as a list of its fields.
SELECT caminho, modificado_em, octet_length(conteudo) AS size_bytes,
       [[CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
         FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)]
        FOR line IN regexp_split_to_array(ltrim(decode(conteudo), chr(65279)), '\r?\n')
        IF regexp_matches(line, '\S')] AS lines
FROM station_day_files
