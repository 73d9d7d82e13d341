SELECT source_system_transaction_id, CAST(5 AS BIGINT) AS source_system_key,
    facts.transaction_type AS source_system_transaction_type,
    portfolio_id AS src_portfolio_id, entity_id AS src_entity_id, security_id AS src_security_id,
    _record_id AS _bronze_record_id, _ingested_at AS _source_modified_at, _batch_id, _source_file,
    count(*) OVER same_id AS delivery_count, min(_ingested_at) OVER same_id AS first_ingested_at
FROM transaction_daily_load facts
JOIN src_txn_mgmt_raw ON trimmed(transaction_id) = source_system_transaction_id
WINDOW same_id AS (PARTITION BY source_system_transaction_id)
QUALIFY row_number() OVER (PARTITION BY source_system_transaction_id ORDER BY _ingested_at DESC, _record_id DESC) = 1
