SELECT source_system_transaction_id, as_of_date, entity_name, security_name, transaction_amount_usd,
    CAST(round(CAST(transaction_amount_local AS DECIMAL(20, 4)) * base_fx_rate, 4) AS DECIMAL(38, 4)) AS expected_usd,
    CAST(transaction_amount_usd - expected_usd AS DECIMAL(38, 4)) AS difference_usd
FROM transaction_daily_load
JOIN conform_entity USING (entity_enterprise_key)
JOIN own_securities USING (security_enterprise_key)
WHERE abs(difference_usd) > 0.01
