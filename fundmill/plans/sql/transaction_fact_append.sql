-- Without the surrogate key, whose value is open.
WITH latest AS (
    SELECT *, CASE WHEN _ingested_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 1 ELSE 2 END AS run,
        to_json(struct_pack(as_of_date, transaction_status, usd := CAST(transaction_amount_usd AS VARCHAR))) AS content
    FROM judged_transactions
    QUALIFY row_number() OVER (
        PARTITION BY stm_transaction_id, run ORDER BY _ingested_at DESC, _bronze_record_id DESC
    ) = 1
)
SELECT stm_transaction_id AS source_system_transaction_id, run AS loaded_in_run,
    as_of_date, transaction_status, transaction_amount_usd,
    coalesce(lead(content) OVER in_turn <> content, false) AS missed_correction
FROM latest
SEMI JOIN security_daily_load USING (security_enterprise_key)
WHERE failed = ''
WINDOW in_turn AS (PARTITION BY stm_transaction_id ORDER BY run)
QUALIFY row_number() OVER in_turn = 1
