WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+'
        ) AS terms
    FROM documents
), occurrences AS (
    SELECT document, lang, source, unnest(terms) AS term FROM texts
), kept AS (
    SELECT lang, term, count(*) AS uses FROM occurrences GROUP BY ALL HAVING count(DISTINCT document) >= 10
), lang_shares AS (
    SELECT lang, term, 1 + 1000000000 * (uses + 2) // sum(uses + 2) OVER (PARTITION BY lang) AS q FROM kept
), shares AS (
    SELECT lang, source, term, q, coalesce(uses, 0) AS own,
        1 + 1000000000 * (own + 2) // sum(own + 2) OVER (PARTITION BY lang, source) AS p
    FROM (SELECT DISTINCT lang, source FROM texts)
    LEFT JOIN lang_shares USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS uses FROM occurrences GROUP BY ALL) USING (lang, source, term)
), items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term IS NOT DISTINCT FROM b.term AND a.source <> b.source
    GROUP BY ALL
    UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE own > 0 AND p > q
)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
    CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 10
