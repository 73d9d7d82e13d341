-- Every raw market security row, cleaned, with the rule it fails and whether a load would examine it.
SELECT *,
    wso_security_id IS NULL OR row_number() OVER (
        PARTITION BY wso_security_id ORDER BY _ingested_at DESC, _bronze_record_id DESC
    ) = 1 AS examined,
    CASE WHEN wso_security_id IS NULL THEN 'NOT_NULL_EK' ELSE '' END AS failed
FROM (
    SELECT trimmed(wso_security_id) AS wso_security_id,
        upper(trimmed(security_type)) AS security_type,
        trimmed(security_name) AS security_name,
        nullif(trimmed(bank_loan_id), '') AS bank_loan_id,
        nullif(trimmed(cusip), '') AS cusip,
        nullif(trimmed(isin), '') AS isin,
        nullif(trimmed(ticker), '') AS ticker,
        trimmed(exchange) AS exchange,
        upper(trimmed(currency)) AS currency,
        upper(trimmed(wso_status)) AS status,
        timezone('UTC', CASE
            WHEN regexp_full_match(trimmed(last_updated), '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                AND NOT starts_with(trimmed(last_updated), '0000')
            THEN TRY_CAST(trimmed(last_updated) AS TIMESTAMP)
            ELSE CAST(read_date(last_updated) AS TIMESTAMP) END) AS last_updated,
        _record_id AS _bronze_record_id, _batch_id, _ingested_at
    FROM src_ws_online_raw
    WHERE _record_type = 'security'
)
