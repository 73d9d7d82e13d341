SELECT stm_transaction_id, portfolio_enterprise_key, entity_enterprise_key, as_of_date, t._ingested_at AS booked_at,
    arg_max(ownership_pct, effective_date) FILTER (
        s._ingested_at <= t._ingested_at AND (replaced_at IS NULL OR replaced_at > t._ingested_at)
    ) AS booked_pct,
    arg_max(ownership_pct, effective_date) FILTER (replaced_at IS NULL) AS current_pct
FROM judged_transactions t
JOIN accepted_stake_statements s
    ON owner_enterprise_key = portfolio_enterprise_key AND owned_enterprise_key = entity_enterprise_key
    AND effective_date <= as_of_date AND coalesce(end_date, DATE 'infinity') > as_of_date
WHERE examined AND t.failed = '' AND bridge = 'PORTFOLIO_ENTITY'
GROUP BY ALL
HAVING booked_pct IS DISTINCT FROM current_pct
