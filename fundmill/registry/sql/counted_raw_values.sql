SELECT raw_table, raw_column, source_value, count(*) AS row_count
FROM (
    SELECT 'src_enterprise_raw' AS raw_table, * FROM src_enterprise_raw
    UNION ALL BY NAME SELECT 'src_entity_mgmt_raw' AS raw_table, * FROM src_entity_mgmt_raw
    UNION ALL BY NAME SELECT 'src_asset_mgmt_raw' AS raw_table, * FROM src_asset_mgmt_raw
    UNION ALL BY NAME SELECT 'src_security_mgmt_raw' AS raw_table, * FROM src_security_mgmt_raw
    UNION ALL BY NAME SELECT 'src_txn_mgmt_raw' AS raw_table, * FROM src_txn_mgmt_raw
) UNPIVOT (source_value FOR raw_column IN (COLUMNS(* EXCLUDE (raw_table, _ingested_at))))
GROUP BY ALL
