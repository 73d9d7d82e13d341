SELECT 'silver.security' AS source_table, security_enterprise_key AS business_key,
    'TEAM' AS missing_parent, investment_team_enterprise_key AS parent_enterprise_key
FROM own_securities ANTI JOIN conform_investment_team USING (investment_team_enterprise_key)
UNION ALL SELECT 'silver.security', security_enterprise_key, 'ENTITY', entity_enterprise_key
FROM own_securities ANTI JOIN conform_entity USING (entity_enterprise_key)
UNION ALL SELECT 'silver.security', security_enterprise_key, 'ASSET', asset_enterprise_key
FROM own_securities ANTI JOIN conform_asset USING (asset_enterprise_key)
UNION ALL SELECT 'silver.position_transaction', stm_transaction_id, 'SECURITY', security_enterprise_key
FROM conform_transaction ANTI JOIN security_daily_load USING (security_enterprise_key)
