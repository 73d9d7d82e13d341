SELECT table_name, rows_loaded AS row_count
FROM silver_load_all
WHERE table_name NOT LIKE '%ownership' AND table_name NOT LIKE '%online%'
UNION ALL SELECT 'silver.quarantine', count(*) FROM quarantine_entries
UNION ALL SELECT table_name, rows_written FROM gold_load_all
