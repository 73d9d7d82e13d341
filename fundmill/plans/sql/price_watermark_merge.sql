WITH accepted AS (
    SELECT wso_security_id, price_date, price_close, price_open, price_high, price_low, volume, currency,
        CASE WHEN _ingested_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 1 ELSE 2 END AS run
    FROM judged_prices
    WHERE failed = '' AND (run = 2 OR wso_security_id IN (
        SELECT wso_security_id FROM judged_market_securities WHERE _ingested_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    ))
    QUALIFY row_number() OVER (
        PARTITION BY wso_security_id, price_date, run ORDER BY _ingested_at DESC, _bronze_record_id DESC
    ) = 1
), written AS (
    SELECT * EXCLUDE (run), min(run) AS written_in_run FROM accepted GROUP BY ALL
)
SELECT * FROM written
QUALIFY row_number() OVER (PARTITION BY wso_security_id, price_date ORDER BY written_in_run DESC) = 1
