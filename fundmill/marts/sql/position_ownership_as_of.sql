SELECT p.portfolio_enterprise_key, p.entity_enterprise_key, security_enterprise_key, as_of_date, transaction_type,
    transaction_amount_usd, count(s.effective_date) AS stakes_in_force,
    arg_max(s.ownership_pct, s.effective_date) AS ownership_pct, max(s.effective_date) AS effective_date
FROM position_summary_load p
LEFT JOIN conform_portfolio_entity_ownership s
    ON s.portfolio_enterprise_key = p.portfolio_enterprise_key AND s.entity_enterprise_key = p.entity_enterprise_key
    AND s.effective_date <= as_of_date AND coalesce(s.end_date, DATE 'infinity') > as_of_date
GROUP BY ALL
