SELECT p.portfolio_enterprise_key, p.entity_enterprise_key, p.security_enterprise_key, as_of_date, transaction_type,
    position_type, transaction_amount_usd, transaction_amount_local, transaction_amount_portfolio,
    portfolio_name, portfolio_group_name, vintage_year, entity_name, entity_type,
    security_type, security_group, security_name, bank_loan_id, cusip, asset_name, asset_type, investment_team_name
FROM position_summary_load p
JOIN conform_investment_team USING (investment_team_enterprise_key)
JOIN conform_entity USING (entity_enterprise_key)
JOIN conform_security USING (security_enterprise_key)
JOIN conform_asset USING (asset_enterprise_key)
JOIN conform_portfolio USING (portfolio_enterprise_key)
JOIN conform_portfolio_group USING (portfolio_group_enterprise_key)
