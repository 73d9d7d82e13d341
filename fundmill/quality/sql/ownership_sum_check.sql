SELECT rule_code, owner_enterprise_key, count(*) AS stake_count,
    CAST(sum(ownership_pct) AS DECIMAL(18, 4)) AS total_pct,
    CAST(coalesce(sum(ownership_pct) FILTER (
        effective_date <= DATE '2025-12-31' AND (end_date IS NULL OR end_date > DATE '2025-12-31')
    ), 0) AS DECIMAL(18, 4)) AS current_pct
FROM (
    SELECT 'BRIDGE_PE_OWNERSHIP_SUM' AS rule_code, portfolio_enterprise_key AS owner_enterprise_key,
        ownership_pct, effective_date, end_date
    FROM conform_portfolio_entity_ownership
    UNION ALL SELECT 'BRIDGE_EA_OWNERSHIP_SUM', entity_enterprise_key, ownership_pct, effective_date, end_date
    FROM conform_entity_asset_ownership
)
GROUP BY rule_code, owner_enterprise_key
HAVING sum(ownership_pct) > 1
