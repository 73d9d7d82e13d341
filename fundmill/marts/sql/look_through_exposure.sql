WITH of_entities AS (
    SELECT portfolio_enterprise_key, entity_enterprise_key, arg_max(ownership_pct, effective_date) AS outer_pct
    FROM conform_portfolio_entity_ownership
    WHERE effective_date <= DATE '2025-12-31' AND (end_date IS NULL OR end_date > DATE '2025-12-31')
    GROUP BY ALL
), of_assets AS (
    SELECT entity_enterprise_key, asset_enterprise_key, arg_max(ownership_pct, effective_date) AS inner_pct
    FROM conform_entity_asset_ownership
    WHERE effective_date <= DATE '2025-12-31' AND (end_date IS NULL OR end_date > DATE '2025-12-31')
    GROUP BY ALL
)
SELECT portfolio_enterprise_key, asset_enterprise_key, count(*) AS entity_count,
    CAST(sum(outer_pct * inner_pct) AS DECIMAL(18, 8)) AS look_through_pct,
    CAST(round(sum(outer_pct * inner_pct) * last_valuation_amount, 2) AS DECIMAL(28, 2)) AS exposure_amount,
    last_valuation_currency
FROM of_entities
JOIN of_assets USING (entity_enterprise_key)
JOIN conform_asset USING (asset_enterprise_key)
GROUP BY portfolio_enterprise_key, asset_enterprise_key, last_valuation_amount, last_valuation_currency
