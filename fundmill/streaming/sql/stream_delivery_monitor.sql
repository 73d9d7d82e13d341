SELECT ingest_date, count(*) AS row_count, count(*) - count(business_date) AS undated_rows,
    count(*) FILTER (business_date > ingest_date) AS future_rows,
    count(*) FILTER (business_date < ingest_date - 7) AS backdated_rows,
    CAST(max(ingest_date - business_date) AS INTEGER) AS max_lag_days
FROM (
    SELECT CAST(timezone('UTC', _ingested_at) AS DATE) AS ingest_date, read_date(as_of_date) AS business_date
    FROM src_txn_mgmt_raw
)
GROUP BY ingest_date
