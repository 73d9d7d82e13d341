-- A transaction is corrected if both loads accepted it, with other content. Positions sum its last version.
WITH loadable AS (
    SELECT *, to_json([portfolio_enterprise_key, entity_enterprise_key, security_enterprise_key,
            transaction_type, transaction_category, transaction_status, order_id, order_status,
            CAST([as_of_date, order_date] AS VARCHAR), CAST(base_fx_rate AS VARCHAR), CAST(quantity AS VARCHAR),
            CAST([transaction_amount_portfolio, transaction_amount_local, transaction_amount_usd] AS VARCHAR)]) AS content
    FROM (
        SELECT *, _ingested_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' AS is_history
        FROM judged_transactions
        QUALIFY row_number() OVER (
            PARTITION BY stm_transaction_id, is_history ORDER BY _ingested_at DESC, _bronze_record_id DESC
        ) = 1
    )
    SEMI JOIN security_daily_load USING (security_enterprise_key)
    WHERE failed = ''
), positions AS (
    SELECT portfolio_enterprise_key, entity_enterprise_key, security_enterprise_key, as_of_date, transaction_type,
        count(*) AS facts, CAST(sum(transaction_amount_usd) AS DECIMAL(28, 4)) AS position_usd
    FROM (SELECT * FROM loadable QUALIFY row_number() OVER (PARTITION BY stm_transaction_id ORDER BY is_history) = 1)
    GROUP BY ALL
)
SELECT stm_transaction_id AS source_system_transaction_id, if(is_history, 'REVERSAL', 'REBOOKING') AS entry_type,
    portfolio_enterprise_key, entity_enterprise_key, security_enterprise_key, as_of_date, transaction_type,
    transaction_status, if(is_history, -transaction_amount_usd, transaction_amount_usd) AS transaction_amount_usd,
    facts IS NOT NULL AS position_remains, position_usd
FROM loadable
LEFT JOIN positions
    USING (portfolio_enterprise_key, entity_enterprise_key, security_enterprise_key, as_of_date, transaction_type)
QUALIFY count(DISTINCT content) OVER (PARTITION BY stm_transaction_id) = 2
