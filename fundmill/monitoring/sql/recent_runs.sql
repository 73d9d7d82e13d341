SELECT run_id, job_code, target_layer, target_table, operation, status,
    rows_read, rows_inserted, rows_updated, rows_deleted, rows_quarantined,
    epoch_us(coalesce(end_time, TIMESTAMPTZ '2025-12-31 08:00:00+00')) // 1000000
        - epoch_us(start_time) // 1000000 AS duration_seconds,
    start_time, end_time, error_message
FROM etl_run_log
