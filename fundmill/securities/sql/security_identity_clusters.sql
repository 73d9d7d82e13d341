WITH RECURSIVE records AS (
    SELECT *, side || ':' || record_key AS node FROM (
        SELECT 'INTERNAL' AS side, security_enterprise_key AS record_key,
            bank_loan_id, cusip, isin, ticker, security_type
        FROM own_securities
        UNION ALL SELECT 'MARKET', wso_security_id, bank_loan_id, cusip, isin, ticker, security_type
        FROM conform_market_security
    )
), links AS MATERIALIZED (
    SELECT a.node, b.node AS other FROM records a JOIN records b USING (bank_loan_id)
    UNION SELECT a.node, b.node FROM records a JOIN records b USING (cusip)
    UNION SELECT a.node, b.node FROM records a JOIN records b USING (isin)
    UNION SELECT a.node, b.node FROM records a JOIN records b USING (ticker, security_type)
), reached (node, origin) AS (
    SELECT node, node FROM records
    UNION
    SELECT other, origin FROM reached JOIN links USING (node) WHERE origin < other
)
SELECT side, record_key, cluster_id,
    count(*) FILTER (side = 'INTERNAL') OVER (PARTITION BY cluster_id) AS internal_count,
    count(*) FILTER (side = 'MARKET') OVER (PARTITION BY cluster_id) AS market_count
FROM records
JOIN (SELECT node, min(origin) AS cluster_id FROM reached GROUP BY node) USING (node)
