-- Without the surrogate key, whose value is open.
SELECT entity_enterprise_key, entity_name, entity_type, entity_status,
    coalesce(owners.stakes, 0) AS portfolio_stakes, coalesce(owners.partners, 0) AS owner_portfolios,
    coalesce(assets.stakes, 0) AS asset_stakes, coalesce(assets.partners, 0) AS owned_assets
FROM conform_entity
LEFT JOIN (
    SELECT entity_enterprise_key, count(*) AS stakes, count(DISTINCT portfolio_enterprise_key) AS partners
    FROM conform_portfolio_entity_ownership GROUP BY ALL
) owners USING (entity_enterprise_key)
LEFT JOIN (
    SELECT entity_enterprise_key, count(*) AS stakes, count(DISTINCT asset_enterprise_key) AS partners
    FROM conform_entity_asset_ownership GROUP BY ALL
) assets USING (entity_enterprise_key)
