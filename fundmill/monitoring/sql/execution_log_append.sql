SELECT run_id, job_id, status, start_time,
    epoch_us(end_time) // 1000000 - epoch_us(start_time) // 1000000 AS duration_seconds,
    CASE WHEN start_time < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 1 ELSE 2 END AS appended_in_load
FROM etl_run_log
JOIN registered_jobs USING (job_code)
