SELECT job_code, executed_by, CAST(timezone('UTC', start_time) AS DATE) AS run_date, count(*) AS run_count,
    count(*) FILTER (status = 'FAILED') AS failed_count, count(*) FILTER (status = 'RUNNING') AS running_count,
    CAST(sum(coalesce(rows_quarantined, 0)) AS BIGINT) AS rows_quarantined,
    epoch_us(max(coalesce(end_time, TIMESTAMPTZ '2025-12-31 08:00:00+00'))) // 1000000
        - epoch_us(min(start_time)) // 1000000 AS elapsed_seconds,
    sla_minutes, elapsed_seconds > 60 * sla_minutes AS sla_breached
FROM etl_run_log
LEFT JOIN registered_jobs USING (job_code)
GROUP BY job_code, executed_by, run_date, sla_minutes
