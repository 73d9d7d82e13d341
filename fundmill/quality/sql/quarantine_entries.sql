SELECT table_name AS source_table, _bronze_record_id, unnest(split(failed, ',')) AS failed_rule,
    'PENDING' AS resolution_status, _ingested_at
FROM judged_rows
WHERE examined AND failed <> ''
