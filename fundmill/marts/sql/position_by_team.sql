SELECT investment_team_name, as_of_date, sum(transaction_amount_usd * allocation_pct) AS weighted_amount_usd,
    sum(transaction_amount_usd) AS total_exposure_usd, count(*) AS position_count
FROM position_summary_load
JOIN conform_investment_team USING (investment_team_enterprise_key)
GROUP BY ALL
