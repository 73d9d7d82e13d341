SELECT raw_table, count(_batch_id) AS row_count, count(DISTINCT _batch_id) AS batch_count,
    max(_ingested_at) AS last_ingested_at,
    epoch_us(TIMESTAMPTZ '2025-12-31 08:00:00+00') // 60000000 - epoch_us(max(_ingested_at)) // 60000000 AS age_minutes,
    contract_version, freshness_sla_minutes, age_minutes > freshness_sla_minutes AS is_stale
FROM (
    SELECT 'src_' || unnest(['enterprise', 'entity_mgmt', 'asset_mgmt', 'security_mgmt', 'txn_mgmt', 'ws_online'])
        || '_raw' AS raw_table
)
LEFT JOIN raw_arrivals USING (raw_table)
LEFT JOIN (
    SELECT * FROM data_contracts WHERE contract_status = 'ACTIVE'
    QUALIFY row_number() OVER (PARTITION BY raw_table ORDER BY contract_version DESC, contract_id DESC) = 1
) USING (raw_table)
GROUP BY raw_table, contract_version, freshness_sla_minutes
