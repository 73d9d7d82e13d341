WITH batches AS (
    SELECT raw_table, _batch_id, count(*) AS row_count, CAST(timezone('UTC', min(_ingested_at)) AS DATE) AS began,
        list(_record_type) AS record_types
    FROM raw_arrivals GROUP BY raw_table, _batch_id
), headers AS (
    (SELECT 'src_enterprise_raw' AS raw_table, json_keys(to_json(t)) AS present FROM src_enterprise_raw t LIMIT 1)
    UNION ALL (SELECT 'src_entity_mgmt_raw', json_keys(to_json(t)) FROM src_entity_mgmt_raw t LIMIT 1)
    UNION ALL (SELECT 'src_asset_mgmt_raw', json_keys(to_json(t)) FROM src_asset_mgmt_raw t LIMIT 1)
    UNION ALL (SELECT 'src_security_mgmt_raw', json_keys(to_json(t)) FROM src_security_mgmt_raw t LIMIT 1)
    UNION ALL (SELECT 'src_txn_mgmt_raw', json_keys(to_json(t)) FROM src_txn_mgmt_raw t LIMIT 1)
    UNION ALL (SELECT 'src_ws_online_raw', json_keys(to_json(t)) FROM src_ws_online_raw t LIMIT 1)
), terms AS (
    SELECT *,
        coalesce(json_extract_string(TRY_CAST(schema_definition AS JSON), '$.columns[*]'), []) AS agreed_columns,
        coalesce(json_extract_string(TRY_CAST(schema_definition AS JSON), '$.record_types[*]'), []) AS agreed_types,
        TRY_CAST(json_extract_string(TRY_CAST(volume_expectation AS JSON), '$.typical_rows') AS DOUBLE) AS typical_rows
    FROM data_contracts
    WHERE contract_status IN ('ACTIVE', 'DEPRECATED')
)
SELECT batches.raw_table, _batch_id, row_count, contract_id,
    CAST(len(list_distinct([c FOR c IN agreed_columns IF NOT list_contains(present, c)])) AS INTEGER)
        AS missing_columns,
    CASE WHEN len(agreed_types) = 0 THEN 0
        WHEN len(agreed_types) > 0 THEN len([t FOR t IN record_types IF NOT list_contains(agreed_types, t)])
        END AS unknown_type_rows,
    CASE WHEN typical_rows > 0 THEN row_count / typical_rows END AS volume_ratio,
    CASE WHEN contract_id IS NULL THEN 'NO_CONTRACT' WHEN missing_columns + unknown_type_rows = 0 THEN 'OK'
        WHEN breaking_change_policy = 'BLOCK' THEN 'BLOCK' ELSE 'WARN' END AS verdict
FROM batches
JOIN headers USING (raw_table)
LEFT JOIN terms ON terms.raw_table = batches.raw_table
    AND effective_date <= began AND coalesce(expiration_date, DATE 'infinity') > began
QUALIFY row_number() OVER (
    PARTITION BY batches.raw_table, _batch_id ORDER BY contract_version DESC, contract_id DESC
) = 1
