SELECT 'gold.investment_team_dimension' AS table_name, count(*) AS rows_read, count(*) AS rows_written
FROM conform_investment_team
UNION ALL SELECT 'gold.portfolio_group_dimension', count(*), count(*) FROM conform_portfolio_group
UNION ALL SELECT 'gold.portfolio_dimension', count(*), count(*) FROM conform_portfolio
UNION ALL SELECT 'gold.entity_dimension', count(*), count(*) FROM conform_entity
UNION ALL SELECT 'gold.asset_dimension', count(*), count(*) FROM conform_asset
UNION ALL SELECT 'gold.portfolio_entity_bridge', count(*), count(*) FROM conform_portfolio_entity_ownership
UNION ALL SELECT 'gold.entity_asset_bridge', count(*), count(*) FROM conform_entity_asset_ownership
UNION ALL SELECT 'gold.security_dimension', (SELECT count(*) FROM own_securities), count(*) FROM security_daily_load
UNION ALL SELECT 'gold.position_transactions_fact', (SELECT count(*) FROM conform_transaction), count(*)
FROM transaction_daily_load
UNION ALL SELECT 'gold.position_fact', (SELECT count(*) FROM transaction_daily_load), count(*)
FROM position_summary_load
UNION ALL SELECT 'gold.position_team_bridge', count(*), count(*) FROM position_summary_load
