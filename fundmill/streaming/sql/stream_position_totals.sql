SELECT portfolio_enterprise_key, as_of_date, transaction_type, count(*) AS transaction_count,
    sum(transaction_amount_usd) AS total_usd
FROM stream_conform_transactions
GROUP BY ALL
