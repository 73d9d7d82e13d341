-- Without the surrogate keys, whose values are open.
SELECT 'TEAM' AS member_type, investment_team_enterprise_key AS enterprise_key,
    investment_team_name AS member_name, NULL AS parent_enterprise_key
FROM conform_investment_team
UNION ALL SELECT 'FUND', portfolio_group_enterprise_key, portfolio_group_name, investment_team_enterprise_key
FROM conform_portfolio_group
UNION ALL SELECT 'PORTFOLIO', portfolio_enterprise_key, portfolio_name, portfolio_group_enterprise_key
FROM conform_portfolio
