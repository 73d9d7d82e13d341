SELECT raw_table,
    CASE WHEN raw_table = 'src_txn_mgmt_raw' THEN CASE WHEN days_old > 180 THEN 'ARCHIVE' ELSE 'KEEP' END
        WHEN days_old > 180 THEN 'PURGE' WHEN days_old > 60 THEN 'ARCHIVE' ELSE 'KEEP' END AS action,
    count(*) AS row_count, min(_ingested_at) AS oldest, max(_ingested_at) AS newest
FROM (SELECT *, DATE '2025-12-31' - CAST(timezone('UTC', _ingested_at) AS DATE) AS days_old FROM raw_arrivals)
GROUP BY ALL
