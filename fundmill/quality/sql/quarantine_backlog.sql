SELECT table_name AS source_table, count(*) AS pending_rows, count(*) FILTER (age_days > 90) AS overdue_rows,
    avg(age_days) AS mean_age_days, CAST(max(age_days) AS INTEGER) AS max_age_days
FROM (SELECT *, DATE '2025-12-31' - CAST(timezone('UTC', _ingested_at) AS DATE) AS age_days FROM judged_rows)
WHERE examined AND failed <> ''
GROUP BY table_name
