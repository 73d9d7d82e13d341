-- The sizes whose quantiles the amount report estimates.
SELECT security_type, transaction_type, list_sort(list(abs(transaction_amount_usd))) AS sizes
FROM transaction_daily_load
JOIN own_securities USING (security_enterprise_key)
WHERE transaction_amount_usd IS NOT NULL
GROUP BY ALL
