-- Without the payload and the explanation, whose wording is open.
SELECT * EXCLUDE (_ingested_at)
FROM quarantine_entries
WHERE source_table IN (
    'silver.investment_team', 'silver.portfolio_group', 'silver.portfolio', 'silver.entity', 'silver.asset'
)
