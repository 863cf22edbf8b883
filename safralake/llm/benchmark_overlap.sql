-- The words of each document that lie in 13 words of a benchmark item, or in all of a shorter one.
WITH parts AS (
    SELECT
        row_number() OVER () AS row_id,
        doc_id,
        item_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT doc_id, NULL AS item_id, text FROM documents
        UNION ALL
        SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
    )
),
sizes AS (
    SELECT DISTINCT least(len(words), 13) AS n FROM parts WHERE item_id IS NOT NULL AND len(words) > 0
),
longest_runs AS (
    SELECT row_id, item_id, n_words, start, list(word) OVER next AS longest
    FROM (
        SELECT row_id, item_id, len(words) AS n_words,
            unnest(words) AS word, generate_subscripts(words, 1) AS start
        FROM parts
    )
    WINDOW next AS (PARTITION BY row_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
runs AS (
    SELECT row_id, item_id, n, start, longest[:n] AS run
    FROM longest_runs
    JOIN sizes ON n <= len(longest) AND (item_id IS NULL OR n = least(n_words, 13))
),
hits AS (
    SELECT row_id, count(DISTINCT place) AS n, list_sort(list(DISTINCT item_id)) AS items
    FROM (
        SELECT doc.row_id, item.item_id, unnest(range(doc.start, doc.start + doc.n)) AS place
        FROM runs AS doc JOIN runs AS item USING (run)
        WHERE doc.item_id IS NULL AND item.item_id IS NOT NULL
    )
    GROUP BY row_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(hits.n, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM parts LEFT JOIN hits USING (row_id)
WHERE item_id IS NULL
