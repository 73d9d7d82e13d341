SELECT table_name, strftime(as_of_date, '%Y-%m') AS month, count(*) AS row_count,
    min(as_of_date) AS first_date, max(as_of_date) AS last_date, sum(transaction_amount_usd) AS total_usd
FROM (
    SELECT 'gold.position_transactions_fact' AS table_name, as_of_date, transaction_amount_usd
    FROM transaction_daily_load
    UNION ALL SELECT 'gold.position_fact', as_of_date, transaction_amount_usd FROM position_summary_load
)
GROUP BY ALL
