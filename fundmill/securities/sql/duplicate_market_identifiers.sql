SELECT identifier_kind, identifier_value, security_type, count(*) AS security_count,
    min(wso_security_id) AS first_wso_security_id, max(wso_security_id) AS last_wso_security_id
FROM (
    SELECT 'BANK_LOAN_ID' AS identifier_kind, bank_loan_id AS identifier_value, '' AS security_type, wso_security_id
    FROM conform_market_security
    UNION ALL SELECT 'CUSIP', cusip, '', wso_security_id FROM conform_market_security
    UNION ALL SELECT 'ISIN', isin, '', wso_security_id FROM conform_market_security
    UNION ALL SELECT 'TICKER_TYPE', ticker, security_type, wso_security_id FROM conform_market_security
)
WHERE identifier_value IS NOT NULL AND security_type IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
