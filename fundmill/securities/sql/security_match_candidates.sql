WITH agreements AS (
    SELECT security_enterprise_key, wso_security_id, 1 AS tier
    FROM own_securities JOIN conform_market_security USING (bank_loan_id)
    UNION ALL SELECT security_enterprise_key, wso_security_id, 2
    FROM own_securities JOIN conform_market_security USING (cusip)
    UNION ALL SELECT security_enterprise_key, wso_security_id, 3
    FROM own_securities JOIN conform_market_security USING (isin)
    UNION ALL SELECT security_enterprise_key, wso_security_id, 4
    FROM own_securities JOIN conform_market_security USING (ticker, security_type)
)
SELECT security_enterprise_key, wso_security_id,
    ['BANK_LOAN_ID', 'CUSIP', 'ISIN', 'TICKER_TYPE'][min(tier)] AS match_key,
    row_number() OVER (PARTITION BY security_enterprise_key ORDER BY min(tier), wso_security_id) AS match_rank,
    count(*) OVER (PARTITION BY security_enterprise_key) AS match_count
FROM agreements
GROUP BY security_enterprise_key, wso_security_id
