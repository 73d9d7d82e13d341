-- Every raw price row, cleaned, with the rule it fails and whether a load would examine it.
SELECT *,
    wso_security_id IS NULL OR price_date IS NULL OR row_number() OVER (
        PARTITION BY wso_security_id, price_date ORDER BY _ingested_at DESC, _bronze_record_id DESC
    ) = 1 AS examined,
    CASE WHEN price_date IS NULL THEN 'PRICE_DATE_VALID'
        WHEN wso_security_id IN (SELECT wso_security_id FROM conform_market_security) THEN ''
        ELSE 'PRICE_WSO_SEC_EXISTS' END AS failed
FROM (
    SELECT trimmed(wso_security_id) AS wso_security_id,
        read_date(price_date) AS price_date,
        read_decimal(price_close, 18, 6) AS price_close,
        read_decimal(price_open, 18, 6) AS price_open,
        read_decimal(price_high, 18, 6) AS price_high,
        read_decimal(price_low, 18, 6) AS price_low,
        read_integer(volume, BIGINT) AS volume,
        upper(trimmed(currency)) AS currency,
        _record_id AS _bronze_record_id, _batch_id, _ingested_at
    FROM src_ws_online_raw
    WHERE _record_type = 'pricing'
)
