SELECT security_type, match_status, coalesce(match_key, 'NONE') AS match_key,
    count(DISTINCT security_enterprise_key) AS security_count,
    count(DISTINCT security_enterprise_key)
        / sum(count(DISTINCT security_enterprise_key)) OVER (PARTITION BY security_type) AS share_of_type,
    count(stm_transaction_id) AS transaction_count,
    coalesce(sum(abs(transaction_amount_usd)), 0) AS gross_usd
FROM conform_security
LEFT JOIN conform_transaction USING (security_enterprise_key)
GROUP BY 1, 2, 3
