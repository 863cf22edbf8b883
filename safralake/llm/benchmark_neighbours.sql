WITH texts AS (
    SELECT TRUE AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT FALSE, doc_id, text FROM documents
), terms AS MATERIALIZED (
    SELECT is_item, number, id, term, count(*) AS tf
    FROM (SELECT *, row_number() OVER () AS number FROM texts),
        unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS found(term)
    GROUP BY ALL
), postings AS (
    SELECT *,
        (sum(tf) OVER (PARTITION BY number))::BIGINT AS n,
        count(*) OVER (PARTITION BY term) AS df
    FROM terms
    WHERE NOT is_item
), corpus AS (
    SELECT count(DISTINCT number) AS n_docs, sum(tf)::BIGINT AS n_terms FROM postings
), scores AS (
    SELECT
        item.number,
        item.id AS item_id,
        doc.id AS doc_id,
        sum(
            item.tf * floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
            * (1000000000 * doc.tf // (1000 * doc.tf + 8 * (25 + 75 * n * n_docs // n_terms)))
        )::BIGINT AS score
    FROM terms AS item JOIN postings AS doc USING (term), corpus
    WHERE item.is_item
    GROUP BY item.number, item.id, doc.number, doc.id
)
SELECT
    item_id,
    (row_number() OVER (PARTITION BY number ORDER BY score DESC, doc_id NULLS LAST))::INT AS rank,
    doc_id,
    score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
