WITH by_quarter AS (
    SELECT portfolio_group_enterprise_key, CAST(date_trunc('quarter', as_of_date) AS DATE) AS quarter_start,
        coalesce(sum(transaction_amount_usd) FILTER (transaction_type = 'BUY'), 0) AS bought_usd,
        coalesce(sum(transaction_amount_usd) FILTER (transaction_type = 'SELL'), 0) AS sold_usd,
        coalesce(sum(transaction_amount_usd) FILTER (transaction_type IN ('DIVIDEND', 'INTEREST')), 0) AS income_usd,
        coalesce(sum(transaction_amount_usd) FILTER (transaction_type = 'FEE'), 0) AS fees_usd
    FROM position_summary_load
    JOIN conform_portfolio USING (portfolio_enterprise_key)
    GROUP BY 1, 2
)
SELECT by_quarter.*,
    sum(bought_usd) OVER (PARTITION BY portfolio_group_enterprise_key ORDER BY quarter_start) AS bought_to_date_usd,
    CASE WHEN committed_capital > 0 AND committed_capital_currency = 'USD'
        THEN bought_to_date_usd / committed_capital END AS deployed_ratio
FROM by_quarter
JOIN conform_portfolio_group USING (portfolio_group_enterprise_key)
