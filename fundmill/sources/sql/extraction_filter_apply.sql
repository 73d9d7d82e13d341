WITH offered AS (
    SELECT 'src_txn_mgmt_raw' AS raw_table, 'CATEGORY' AS filter_type, trimmed(transaction_category) AS filter_value,
        _record_id, CAST(timezone('UTC', _ingested_at) AS DATE) AS arrived
    FROM src_txn_mgmt_raw
    UNION ALL SELECT 'src_security_mgmt_raw', 'GROUP', trimmed(security_group),
        _record_id, CAST(timezone('UTC', _ingested_at) AS DATE)
    FROM src_security_mgmt_raw
)
SELECT offered.raw_table, _record_id, min(filter_id) AS filter_id, filter_value
FROM offered
JOIN extraction_filters filters USING (filter_type, filter_value)
WHERE is_active AND effective_date <= arrived AND (expiration_date IS NULL OR expiration_date > arrived)
    AND (filter_type = 'GROUP' OR filters.raw_table = offered.raw_table)
GROUP BY ALL
