-- Without the surrogate key, whose value is open.
SELECT portfolio_enterprise_key, fact.entity_enterprise_key, security_enterprise_key, as_of_date, transaction_type,
    'DAILY_SUMMARY' AS position_type,
    CAST(sum(transaction_amount_portfolio) AS DECIMAL(28, 4)) AS transaction_amount_portfolio,
    CAST(sum(transaction_amount_local) AS DECIMAL(28, 4)) AS transaction_amount_local,
    CAST(sum(transaction_amount_usd) AS DECIMAL(28, 4)) AS transaction_amount_usd,
    investment_team_enterprise_key, CAST(1 AS DECIMAL(5, 4)) AS allocation_pct
FROM transaction_daily_load fact
JOIN security_daily_load USING (security_enterprise_key)
GROUP BY ALL
