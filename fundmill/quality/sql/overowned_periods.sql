WITH stakes AS (
    SELECT 'ENTITY' AS owned_type, entity_enterprise_key AS owned_enterprise_key,
        ownership_pct, effective_date, end_date
    FROM conform_portfolio_entity_ownership
    UNION ALL SELECT 'ASSET', asset_enterprise_key, ownership_pct, effective_date, end_date
    FROM conform_entity_asset_ownership
), turning_days AS (
    SELECT owned_type, owned_enterprise_key, effective_date AS on_day FROM stakes
    UNION SELECT owned_type, owned_enterprise_key, end_date FROM stakes WHERE end_date IS NOT NULL
), totals AS (
    SELECT owned_type, owned_enterprise_key, on_day,
        coalesce(sum(ownership_pct) FILTER (
            effective_date <= on_day AND (end_date IS NULL OR end_date > on_day)
        ), 0) AS pct
    FROM turning_days JOIN stakes USING (owned_type, owned_enterprise_key)
    GROUP BY owned_type, owned_enterprise_key, on_day
), ends AS (
    SELECT *, min(CASE WHEN pct <= 1 THEN on_day END) OVER (
        PARTITION BY owned_type, owned_enterprise_key ORDER BY on_day DESC
    ) AS period_end
    FROM totals
)
SELECT owned_type, owned_enterprise_key, min(on_day) AS period_start, period_end,
    CAST(max(pct) AS DECIMAL(18, 4)) AS peak_pct
FROM ends
WHERE pct > 1
GROUP BY ALL
