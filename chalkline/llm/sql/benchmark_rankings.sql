WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM (SELECT DISTINCT item_id, text FROM benchmark)
    UNION ALL
    SELECT false, doc_id, text FROM documents
), terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), counts AS (
    SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_item GROUP BY ALL
), weighted AS (
    SELECT doc_id, term, tf,
           floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT
               AS w,
           25 + 75 * sum(tf) OVER (PARTITION BY doc_id) * n_docs // sum(tf) OVER () AS m
    FROM (SELECT *, count(DISTINCT doc_id) OVER () AS n_docs FROM counts)
), scores AS (
    SELECT id AS item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM terms
    JOIN weighted USING (term)
    WHERE is_item
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
