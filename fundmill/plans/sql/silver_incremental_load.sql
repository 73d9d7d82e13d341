-- A first load, which has no high-water marks yet.
SELECT table_name, rows_read, rows_loaded AS rows_inserted, CAST(0 AS BIGINT) AS rows_updated, rows_rejected
FROM silver_load_all
