WITH cells AS (
    SELECT 'src_enterprise_raw' AS raw_table, column_name, cell
    FROM src_enterprise_raw UNPIVOT INCLUDE NULLS (cell FOR column_name IN (start_date, stop_date, committed_capital))
    UNION ALL SELECT 'src_entity_mgmt_raw', column_name, cell
    FROM src_entity_mgmt_raw UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (incorporation_date, effective_date, end_date, ownership_pct))
    UNION ALL SELECT 'src_asset_mgmt_raw', column_name, cell
    FROM src_asset_mgmt_raw UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (acquisition_date, last_valuation_date, last_valuation_amount))
    UNION ALL SELECT 'src_txn_mgmt_raw', column_name, cell
    FROM src_txn_mgmt_raw UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (as_of_date, order_date, amount_portfolio, amount_local, amount_usd, fx_rate, quantity))
    UNION ALL SELECT 'src_ws_online_raw', column_name, cell
    FROM src_ws_online_raw UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (price_date, price_close, price_open, price_high, price_low))
), graded AS (
    SELECT *, CASE WHEN column_name LIKE '%date' THEN 'DATE' ELSE 'DECIMAL' END AS value_kind,
        CASE WHEN column_name LIKE '%date' THEN read_date(cell) IS NOT NULL
            ELSE read_decimal(cell, 18, 4) IS NOT NULL END AS readable
    FROM cells
)
SELECT raw_table, column_name, value_kind, count(*) FILTER (blank(cell)) AS blank_count,
    count(*) FILTER (readable) AS valid_count, count(*) FILTER (NOT readable AND NOT blank(cell)) AS invalid_count
FROM graded
GROUP BY ALL
