WITH early AS (
    SELECT _bronze_record_id
    FROM judged_rows
    WHERE _ingested_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' AND business_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY table_name, business_key ORDER BY _ingested_at DESC, _bronze_record_id DESC
    ) = 1
), teams AS (
    SELECT * FROM judged_teams SEMI JOIN early USING (_bronze_record_id) WHERE failed = ''
), funds AS (
    SELECT * FROM judged_funds
    SEMI JOIN early USING (_bronze_record_id) SEMI JOIN teams USING (investment_team_enterprise_key)
    WHERE NOT blank(portfolio_group_name)
), known AS (
    SELECT portfolio_enterprise_key AS member FROM judged_portfolios
    SEMI JOIN early USING (_bronze_record_id) SEMI JOIN funds USING (portfolio_group_enterprise_key)
    WHERE NOT blank(portfolio_name)
    UNION ALL
    SELECT entity_enterprise_key FROM judged_entities SEMI JOIN early USING (_bronze_record_id) WHERE failed = ''
    UNION ALL
    SELECT security_enterprise_key FROM judged_securities SEMI JOIN early USING (_bronze_record_id) WHERE failed = ''
), retried AS (
    SELECT stm_transaction_id, _bronze_record_id, failed AS remaining_rules,
        list_sort(list_distinct([
            CASE WHEN portfolio_enterprise_key IS NOT NULL AND portfolio_enterprise_key NOT IN (FROM known)
                THEN 'TXN_PORTFOLIO_EXISTS' END,
            CASE WHEN entity_enterprise_key IS NOT NULL AND entity_enterprise_key NOT IN (FROM known)
                THEN 'TXN_ENTITY_EXISTS' END,
            CASE WHEN security_enterprise_key IS NOT NULL AND security_enterprise_key NOT IN (FROM known)
                THEN 'TXN_SECURITY_EXISTS' END
        ] || [code FOR code IN split(failed, ',') IF code <> '' AND code NOT LIKE '%EXISTS'])) AS codes
    FROM judged_transactions SEMI JOIN early USING (_bronze_record_id)
)
SELECT stm_transaction_id, _bronze_record_id, array_to_string(codes, ',') AS first_rules, remaining_rules,
    CASE WHEN remaining_rules = '' THEN 'REPROCESSED' ELSE 'PENDING' END AS resolution_status
FROM retried
WHERE len(codes) > 0
