SELECT 'src_enterprise_raw' AS raw_table, _batch_id, _ingested_at, _record_type FROM src_enterprise_raw
UNION ALL SELECT 'src_entity_mgmt_raw', _batch_id, _ingested_at, _record_type FROM src_entity_mgmt_raw
UNION ALL SELECT 'src_asset_mgmt_raw', _batch_id, _ingested_at, NULL FROM src_asset_mgmt_raw
UNION ALL SELECT 'src_security_mgmt_raw', _batch_id, _ingested_at, NULL FROM src_security_mgmt_raw
UNION ALL SELECT 'src_txn_mgmt_raw', _batch_id, _ingested_at, NULL FROM src_txn_mgmt_raw
UNION ALL SELECT 'src_ws_online_raw', _batch_id, _ingested_at, _record_type FROM src_ws_online_raw
