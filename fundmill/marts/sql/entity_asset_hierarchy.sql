SELECT entity_enterprise_key, entity_name, entity_type, asset_enterprise_key, ownership_pct, effective_date, end_date,
    asset_name, asset_type, asset_subtype, asset_status, location_country,
    last_valuation_amount, last_valuation_currency
FROM conform_entity
LEFT JOIN (
    FROM conform_entity_asset_ownership WHERE end_date IS NULL OR end_date > DATE '2025-12-31'
) USING (entity_enterprise_key)
LEFT JOIN conform_asset USING (asset_enterprise_key)
