SELECT target_table, count(*) AS run_count, count(*) FILTER (status = 'FAILED') AS failed_count,
    last(status ORDER BY start_time, run_id) AS last_status,
    max(end_time) FILTER (status = 'SUCCEEDED') AS last_success,
    sum(rows_quarantined) / nullif(sum(rows_read), 0) AS quarantine_rate,
    epoch_us(TIMESTAMPTZ '2025-12-31 08:00:00+00') // 60000000 - epoch_us(last_success) // 60000000
        AS minutes_since_success,
    (
        SELECT count(*) FROM quality_rules rules
        WHERE is_active AND rules.target_table IN (runs.target_table, split_part(runs.target_table, '.', 1) || '.*')
    ) AS active_rules
FROM etl_run_log runs
GROUP BY target_table
