-- The words of each document that lie in 13 words which a smaller doc_id also has.
WITH parts AS (
    SELECT
        row_number() OVER () AS row_id,
        doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (
    SELECT row_id, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
),
runs AS (
    SELECT row_id, doc_id, place AS start, list(word) OVER next AS run
    FROM places
    WINDOW next AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY len(run) = 13
),
repeated AS (
    SELECT row_id, start FROM runs QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)
),
kept AS (
    SELECT row_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM places
    ANTI JOIN (SELECT row_id, unnest(range(start, start + 13)) AS place FROM repeated)
        USING (row_id, place)
    GROUP BY row_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    len(words) - coalesce(kept.n, 0) AS n_removed,
    sha256(coalesce(kept.text, '')) AS kept_sha256
FROM parts LEFT JOIN kept USING (row_id)
