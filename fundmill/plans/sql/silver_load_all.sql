SELECT table_name,
    count(examined) AS rows_raw,
    count(*) FILTER (examined) AS rows_read,
    count(*) FILTER (examined AND failed = '') AS rows_loaded,
    count(*) FILTER (examined AND failed <> '') AS rows_rejected,
    CAST(coalesce(sum(len(split(failed, ','))) FILTER (examined AND failed <> ''), 0) AS BIGINT) AS rows_quarantined
FROM (
    SELECT 'silver.' || unnest([
        'investment_team', 'portfolio_group', 'portfolio', 'entity', 'asset', 'ws_online_security',
        'ws_online_pricing', 'portfolio_entity_ownership', 'entity_asset_ownership', 'security', 'position_transaction'
    ]) AS table_name
)
LEFT JOIN judged_rows USING (table_name)
GROUP BY table_name
