WITH occurrences AS (
    SELECT side, id, number, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM (
        SELECT 'document' AS side, doc_id AS id, row_number() OVER () AS number, text FROM documents
        UNION ALL SELECT 'item', item_id, row_number() OVER (), text FROM (SELECT DISTINCT item_id, text FROM benchmark)
    )
), postings AS (
    SELECT id AS doc_id, number AS document, term, count(*) AS tf,
        sum(count(*)) OVER (PARTITION BY number) AS size, count(*) OVER (PARTITION BY term) AS df
    FROM occurrences WHERE side = 'document' GROUP BY id, number, term
), corpus AS (
    SELECT count(DISTINCT document) AS texts, sum(tf) AS all_terms FROM postings
), scores AS (
    SELECT id AS item_id, number, doc_id, CAST(sum(
        CAST(floor(1000 * ln((2 * texts + 2) / (2 * df + 1))) AS BIGINT)
        * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * size * texts // all_terms)))
    ) AS BIGINT) AS score
    FROM corpus, occurrences JOIN postings USING (term)
    WHERE side = 'item'
    GROUP BY id, number, doc_id, document
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY number ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
    doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
