SELECT source_table, failed_rule, resolution_status, count(*) AS row_count,
    min(_ingested_at) AS earliest, max(_ingested_at) AS latest
FROM quarantine_entries
GROUP BY ALL
