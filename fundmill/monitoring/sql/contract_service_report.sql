SELECT contract_id,
    CAST(row_number() OVER (ORDER BY c.job_code, contract_version DESC, contract_id) AS INTEGER) AS list_position,
    c.job_code, source_system_id, contract_version, contract_status, owner, delivery_sla_minutes,
    count(run_date) AS load_count,
    CAST(coalesce(sum(failed_count), 0) AS BIGINT) AS failed_runs,
    CASE WHEN delivery_sla_minutes IS NOT NULL
        THEN count(*) FILTER (WHERE elapsed_seconds > 60 * CAST(delivery_sla_minutes AS BIGINT)) END AS late_count,
    max(elapsed_seconds) AS worst_seconds
FROM data_contracts c
LEFT JOIN job_sla_report loads ON loads.job_code = c.job_code
    AND run_date >= effective_date AND (expiration_date IS NULL OR run_date < expiration_date)
WHERE contract_status = 'ACTIVE'
GROUP BY contract_id, c.job_code, source_system_id, contract_version, contract_status, owner, delivery_sla_minutes
