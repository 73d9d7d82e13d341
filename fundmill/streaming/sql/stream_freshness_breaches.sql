WITH silences AS (
    SELECT raw_table, _ingested_at AS silence_start,
        lead(_ingested_at) OVER (PARTITION BY raw_table ORDER BY _ingested_at) AS silence_end
    FROM (SELECT DISTINCT raw_table, _ingested_at FROM raw_arrivals)
), limited AS (
    SELECT silences.*, contract_id, freshness_sla_minutes,
        silence_start + to_minutes(freshness_sla_minutes) AS breached_at
    FROM silences
    JOIN data_contracts USING (raw_table)
    WHERE contract_status IN ('ACTIVE', 'DEPRECATED')
        AND effective_date <= CAST(timezone('UTC', silence_start) AS DATE)
        AND coalesce(expiration_date, DATE 'infinity') > CAST(timezone('UTC', silence_start) AS DATE)
    QUALIFY row_number() OVER (
        PARTITION BY raw_table, silence_start ORDER BY contract_version DESC, contract_id DESC
    ) = 1
)
SELECT * EXCLUDE (excess), excess // 1000000 AS overdue_seconds
FROM (
    SELECT *, epoch_us(coalesce(silence_end, TIMESTAMPTZ '2025-12-31 08:00:00+00')) - epoch_us(breached_at) AS excess
    FROM limited
)
WHERE excess > 0
