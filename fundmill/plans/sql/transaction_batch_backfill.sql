WITH batches AS (
    SELECT _batch_id, count(*) AS rows_raw, min(_ingested_at) AS began FROM src_txn_mgmt_raw GROUP BY ALL
), latest AS (
    SELECT stm_transaction_id, _batch_id, failed = '' AS valid,
        to_json(CAST([
            portfolio_enterprise_key, entity_enterprise_key, security_enterprise_key, as_of_date || '',
            transaction_type, transaction_category, transaction_status, transaction_amount_portfolio || '',
            transaction_amount_local || '', transaction_amount_usd || '', base_fx_rate || '', quantity || '',
            order_id, order_date || '', order_status
        ] AS VARCHAR[])) AS content
    FROM judged_transactions
    QUALIFY row_number() OVER (
        PARTITION BY stm_transaction_id, _batch_id ORDER BY _ingested_at DESC, _bronze_record_id DESC
    ) = 1
), compared AS (
    SELECT *, lag(content) OVER (PARTITION BY stm_transaction_id, valid ORDER BY began, _batch_id) AS earlier
    FROM latest JOIN batches USING (_batch_id)
)
SELECT _batch_id, rows_raw, count(*) AS rows_read,
    count(*) FILTER (NOT valid) AS rows_rejected,
    count(*) FILTER (valid AND earlier IS NULL) AS rows_inserted,
    count(*) FILTER (valid AND earlier <> content) AS rows_updated,
    count(*) FILTER (valid AND earlier = content) AS rows_unchanged
FROM compared
GROUP BY ALL
