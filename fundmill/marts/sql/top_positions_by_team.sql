SELECT investment_team_enterprise_key,
    CAST(row_number() OVER (
        PARTITION BY investment_team_enterprise_key
        ORDER BY abs(transaction_amount_usd) DESC, portfolio_enterprise_key, entity_enterprise_key,
            security_enterprise_key, as_of_date, transaction_type
    ) AS INTEGER) AS position_rank,
    portfolio_enterprise_key, entity_enterprise_key, security_enterprise_key, as_of_date, transaction_type,
    transaction_amount_usd
FROM position_summary_load
WHERE transaction_amount_usd IS NOT NULL
QUALIFY position_rank <= 10
