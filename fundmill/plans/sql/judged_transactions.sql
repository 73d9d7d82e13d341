-- Every raw transaction row, cleaned, with the rules it fails (sorted) and whether a load would examine it.
SELECT *,
    row_number() OVER (
        PARTITION BY stm_transaction_id ORDER BY _ingested_at DESC, _bronze_record_id DESC
    ) = 1 AS examined,
    concat_ws(',',
        CASE WHEN portfolio_enterprise_key IS NULL OR entity_enterprise_key IS NULL OR security_enterprise_key IS NULL
            THEN 'KEY_TRANSLATION' END,
        CASE WHEN transaction_amount_portfolio IS NULL AND transaction_amount_local IS NULL
            AND transaction_amount_usd IS NULL THEN 'TXN_AMOUNT_PRESENT' END,
        CASE WHEN as_of_date IS NULL THEN 'TXN_DATE_VALID' END,
        CASE WHEN entity_enterprise_key IS NOT NULL
            AND entity_enterprise_key NOT IN (SELECT entity_enterprise_key FROM conform_entity)
            THEN 'TXN_ENTITY_EXISTS' END,
        CASE WHEN portfolio_enterprise_key IS NOT NULL
            AND portfolio_enterprise_key NOT IN (SELECT portfolio_enterprise_key FROM conform_portfolio)
            THEN 'TXN_PORTFOLIO_EXISTS' END,
        CASE WHEN security_enterprise_key IS NOT NULL
            AND security_enterprise_key NOT IN (SELECT security_enterprise_key FROM own_securities)
            THEN 'TXN_SECURITY_EXISTS' END,
        CASE WHEN transaction_status IS NULL THEN 'TXN_STATUS_NOT_NULL' END,
        CASE WHEN transaction_type IS NULL THEN 'TXN_TYPE_NOT_NULL' END
    ) AS failed
FROM (
    SELECT trimmed(transaction_id) AS stm_transaction_id,
        translated(portfolio_id, 'STM-P-') AS portfolio_enterprise_key,
        translated(entity_id, 'STM-E-') AS entity_enterprise_key,
        translated(security_id, 'STM-SEC-') AS security_enterprise_key,
        read_date(as_of_date) AS as_of_date,
        upper(trimmed(transaction_type)) AS transaction_type,
        trimmed(transaction_category) AS transaction_category,
        upper(trimmed(transaction_status)) AS transaction_status,
        read_decimal(amount_portfolio, 18, 4) AS transaction_amount_portfolio,
        read_decimal(amount_local, 18, 4) AS transaction_amount_local,
        read_decimal(amount_usd, 18, 4) AS transaction_amount_usd,
        read_decimal(fx_rate, 18, 8) AS base_fx_rate,
        read_decimal(quantity, 18, 6) AS quantity,
        trimmed(order_id) AS order_id,
        read_date(order_date) AS order_date,
        upper(trimmed(order_status)) AS order_status,
        _record_id AS _bronze_record_id, _batch_id, _ingested_at
    FROM src_txn_mgmt_raw
)
