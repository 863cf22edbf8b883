-- Each document's base measures, and whether they fail it whatever its language and source.
WITH parts AS (
    SELECT
        row_number() OVER () AS row_id,
        doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        list_filter(
            string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
),
runs AS (
    SELECT row_id, start, list(word) OVER eight AS run
    FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM parts)
    WINDOW eight AS (PARTITION BY row_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY len(run) = 8
),
repeated AS (
    SELECT row_id, start FROM runs QUALIFY count(*) OVER (PARTITION BY row_id, run) > 1
),
covered AS (
    SELECT row_id, count(DISTINCT place) AS n
    FROM (SELECT row_id, unnest(range(start, start + 8)) AS place FROM repeated)
    GROUP BY row_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered.n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (row_id)
