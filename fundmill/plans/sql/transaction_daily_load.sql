-- Without the surrogate keys, whose values are open.
SELECT stm_transaction_id AS source_system_transaction_id, * EXCLUDE (stm_transaction_id, _bronze_record_id)
FROM conform_transaction
SEMI JOIN security_daily_load USING (security_enterprise_key)
