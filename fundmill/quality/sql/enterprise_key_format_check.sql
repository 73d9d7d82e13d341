SELECT table_name, business_key AS enterprise_key, _bronze_record_id
FROM judged_rows
JOIN (VALUES
    ('silver.investment_team', 'IT-'), ('silver.portfolio_group', 'PG-'), ('silver.portfolio', 'P-'),
    ('silver.entity', 'E-'), ('silver.asset', 'A-'), ('silver.security', 'SEC-')
) formats (table_name, key_prefix) USING (table_name)
WHERE examined AND failed = '' AND NOT regexp_full_match(substr(business_key, length(key_prefix) + 1), '[0-9]+')
