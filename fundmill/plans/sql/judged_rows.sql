-- The verdict on every raw row of a known record type. Only one-column business keys are given.
SELECT 'silver.investment_team' AS table_name, investment_team_enterprise_key AS business_key,
    _bronze_record_id, _batch_id, _ingested_at, examined, failed
FROM judged_teams
UNION ALL SELECT 'silver.portfolio_group', portfolio_group_enterprise_key,
    _bronze_record_id, _batch_id, _ingested_at, examined, failed FROM judged_funds
UNION ALL SELECT 'silver.portfolio', portfolio_enterprise_key,
    _bronze_record_id, _batch_id, _ingested_at, examined, failed FROM judged_portfolios
UNION ALL SELECT 'silver.entity', entity_enterprise_key,
    _bronze_record_id, _batch_id, _ingested_at, examined, failed FROM judged_entities
UNION ALL SELECT 'silver.asset', asset_enterprise_key,
    _bronze_record_id, _batch_id, _ingested_at, examined, failed FROM judged_assets
UNION ALL SELECT 'silver.ws_online_security', wso_security_id,
    _bronze_record_id, _batch_id, _ingested_at, examined, failed FROM judged_market_securities
UNION ALL SELECT 'silver.ws_online_pricing', NULL,
    _bronze_record_id, _batch_id, _ingested_at, examined, failed FROM judged_prices
UNION ALL SELECT 'silver.portfolio_entity_ownership', NULL,
    _bronze_record_id, _batch_id, _ingested_at, examined, failed FROM judged_portfolio_stakes
UNION ALL SELECT 'silver.entity_asset_ownership', NULL,
    _bronze_record_id, _batch_id, _ingested_at, examined, failed FROM judged_asset_stakes
UNION ALL SELECT 'silver.security', security_enterprise_key,
    _bronze_record_id, _batch_id, _ingested_at, examined, failed FROM judged_securities
UNION ALL SELECT 'silver.position_transaction', stm_transaction_id,
    _bronze_record_id, _batch_id, _ingested_at, examined, failed FROM judged_transactions
