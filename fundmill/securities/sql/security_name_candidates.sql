WITH names AS (
    SELECT side, id, trim(regexp_replace(upper(security_name), '[ \xA0\x09-\x0D]+', ' ', 'g'), ' ') AS name
    FROM (
        SELECT 'own' AS side, security_enterprise_key AS id, security_name
        FROM conform_security WHERE match_status = 'UNMATCHED'
        UNION ALL SELECT 'market', wso_security_id, security_name FROM conform_market_security
    )
    WHERE name <> ''
), pairs AS (
    SELECT own.id AS security_enterprise_key, market.id AS wso_security_id, own.name AS a, market.name AS b
    FROM names own
    JOIN names market ON own.side = 'own' AND market.side = 'market' AND abs(len(own.name) - len(market.name)) <= 2
    -- DuckDB counts edits of bytes, of which a character has four at most.
    WHERE levenshtein(own.name, market.name) <= 8
), measured AS (
    -- With one byte for each different character of a pair, it counts edits of characters.
    SELECT security_enterprise_key, wso_security_id,
        CAST(levenshtein(translate(a, letters, bytes), translate(b, letters, bytes)) AS INTEGER) AS name_distance
    FROM (
        SELECT *, array_to_string(list_distinct(string_split(a || b, '')), '') AS letters,
            array_to_string([chr(CAST(code AS INTEGER)) FOR code IN range(1, 128)], '') AS bytes
        FROM pairs
    )
)
SELECT *,
    CAST(row_number() OVER (
        PARTITION BY security_enterprise_key ORDER BY name_distance, wso_security_id
    ) AS INTEGER) AS candidate_rank,
    count(*) OVER (PARTITION BY security_enterprise_key) AS candidate_count,
    CASE WHEN count(*) OVER (PARTITION BY security_enterprise_key ORDER BY name_distance) = 1
        THEN 'FUZZY' END AS match_confidence
FROM measured
WHERE name_distance <= 2
QUALIFY candidate_rank <= 5
