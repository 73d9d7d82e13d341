SELECT table_name, business_key, count(*) AS row_count, count(DISTINCT _batch_id) AS batch_count,
    min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at,
    count(*) FILTER (recency = 1) > 1 AS latest_is_tied
FROM (
    SELECT *, rank() OVER (PARTITION BY table_name, business_key ORDER BY _ingested_at DESC) AS recency
    FROM judged_rows
    WHERE business_key IS NOT NULL
)
GROUP BY table_name, business_key
HAVING count(*) > 1
