WITH chosen AS (
    SELECT *, match_key = 'CUSIP' AND count(*) OVER (PARTITION BY security_enterprise_key, match_key) > 1 AS ambiguous
    FROM security_match_candidates
    QUALIFY match_rank = 1
)
SELECT security_enterprise_key, wso_security_id,
    CASE WHEN ambiguous THEN 'AMBIGUOUS' WHEN NOT ambiguous THEN 'MATCHED' ELSE 'UNMATCHED' END AS match_status,
    CASE WHEN ambiguous THEN 'CUSIP_AMBIGUOUS' ELSE chosen.match_key END AS match_key,
    CASE WHEN ambiguous THEN 'LOW' WHEN chosen.match_key = 'TICKER_TYPE' THEN 'MEDIUM'
        WHEN NOT ambiguous THEN 'HIGH' END AS match_confidence
FROM own_securities
LEFT JOIN chosen USING (security_enterprise_key)
