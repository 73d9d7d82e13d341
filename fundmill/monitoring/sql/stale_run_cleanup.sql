SELECT run_id, CASE WHEN was_stale THEN 'FAILED' ELSE status END AS status, start_time,
    CASE WHEN was_stale THEN TIMESTAMPTZ '2025-12-31 08:00:00+00' ELSE end_time END AS end_time,
    CASE WHEN was_stale THEN 'Marked as failed by stale run cleanup after 120 minutes'
        ELSE error_message END AS error_message,
    was_stale
FROM (SELECT *, status = 'RUNNING' AND start_time < TIMESTAMPTZ '2025-12-31 06:00:00+00' AS was_stale FROM etl_run_log)
