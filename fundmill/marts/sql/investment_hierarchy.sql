SELECT investment_team_enterprise_key, investment_team_name, portfolio_group_enterprise_key, portfolio_group_name,
    vintage_year, strategy, fund_status, portfolio_enterprise_key, portfolio_name,
    entity_enterprise_key, ownership_pct, effective_date, end_date, entity_name, entity_type, entity_status
FROM conform_portfolio
JOIN conform_portfolio_group USING (portfolio_group_enterprise_key)
JOIN conform_investment_team USING (investment_team_enterprise_key)
LEFT JOIN (
    FROM conform_portfolio_entity_ownership WHERE end_date IS NULL OR end_date > DATE '2025-12-31'
) USING (portfolio_enterprise_key)
LEFT JOIN conform_entity USING (entity_enterprise_key)
