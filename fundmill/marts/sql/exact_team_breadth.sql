-- The numbers that the team breadth report estimates.
SELECT investment_team_enterprise_key, period, count(*) AS transaction_count,
    count(DISTINCT portfolio_enterprise_key) AS portfolio_count,
    count(DISTINCT fact.entity_enterprise_key) AS entity_count,
    count(DISTINCT security_enterprise_key) AS security_count
FROM (SELECT *, unnest([strftime(as_of_date, '%Y-%m'), 'ALL']) AS period FROM transaction_daily_load) fact
JOIN own_securities USING (security_enterprise_key)
GROUP BY ALL
