-- Without the surrogate keys, whose values are open.
WITH stakes AS (
    SELECT 'PORTFOLIO_ENTITY' AS bridge, portfolio_enterprise_key AS owner_enterprise_key,
        entity_enterprise_key AS owned_enterprise_key, * EXCLUDE (portfolio_enterprise_key, entity_enterprise_key)
    FROM judged_portfolio_stakes
    UNION ALL SELECT 'ENTITY_ASSET', * FROM judged_asset_stakes
), accepted AS (
    SELECT *, _ingested_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AS later
    FROM stakes
    QUALIFY failed = '' AND row_number() OVER (
        PARTITION BY bridge, owner_enterprise_key, owned_enterprise_key, effective_date, later
        ORDER BY _ingested_at DESC, _bronze_record_id DESC
    ) = 1
), actions AS (
    SELECT bridge, owner_enterprise_key, owned_enterprise_key, effective_date,
        CASE WHEN bool_and(later) THEN 'INSERT' WHEN NOT bool_or(later) THEN 'KEPT'
            WHEN count(DISTINCT (ownership_pct, coalesce(end_date, DATE '9999-12-31'))) = 2 THEN 'UPDATE'
            ELSE 'UNCHANGED' END AS action
    FROM accepted GROUP BY ALL
)
SELECT bridge, owner_enterprise_key, owned_enterprise_key, effective_date, ownership_pct, end_date, action
FROM actions JOIN accepted USING (bridge, owner_enterprise_key, owned_enterprise_key, effective_date)
WHERE later = (action IN ('INSERT', 'UPDATE'))
