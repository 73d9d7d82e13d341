-- Each table as two loads leave it, and then the place of each row at each stage.
WITH accepted AS (
    SELECT *, to_json(struct_pack(portfolio_enterprise_key, entity_enterprise_key, security_enterprise_key,
            as_of_date, transaction_type)) AS grain,
        to_json([transaction_category, transaction_status, order_id, order_status, CAST(order_date AS VARCHAR),
            CAST([transaction_amount_portfolio, transaction_amount_local, transaction_amount_usd] AS VARCHAR),
            CAST(base_fx_rate AS VARCHAR), CAST(quantity AS VARCHAR)]) AS other_values
    FROM (
        SELECT *
        FROM judged_transactions
        JOIN (VALUES (1), (2)) loads (load) ON load = 2 OR _ingested_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
        QUALIFY row_number() OVER (
            PARTITION BY stm_transaction_id, load ORDER BY _ingested_at DESC, _bronze_record_id DESC
        ) = 1
    )
    JOIN (VALUES (1), (2)) states (after_load) ON load <= after_load
    WHERE failed = ''
), facts AS (
    SELECT * FROM accepted
    SEMI JOIN security_daily_load USING (security_enterprise_key)
    QUALIFY load = min(load) OVER (PARTITION BY stm_transaction_id, after_load)
), stored (table_name, after_load, row_key, content, as_of_date, usd) AS (
    SELECT 'silver.position_transaction', after_load, stm_transaction_id, concat(grain, other_values),
        as_of_date, transaction_amount_usd
    FROM accepted
    QUALIFY load = max(load) OVER (PARTITION BY stm_transaction_id, after_load)
    UNION ALL
    SELECT 'gold.position_transactions_fact', after_load, stm_transaction_id, '', as_of_date, transaction_amount_usd
    FROM facts
    UNION ALL
    SELECT 'gold.position_fact', after_load, CAST(grain AS VARCHAR),
        CAST([sum(transaction_amount_portfolio), sum(transaction_amount_local), sum(transaction_amount_usd)] AS VARCHAR),
        as_of_date, sum(transaction_amount_usd)
    FROM facts
    GROUP BY after_load, grain, as_of_date
), stages (stage, after_load, last_sweep) AS (
    VALUES (1, 1, DATE '2027-05-15'), (2, 1, DATE '2030-05-15'), (3, 2, DATE '2030-05-15')
), placed AS (
    SELECT stage, table_name, as_of_date, usd,
        CASE WHEN min(after_load) OVER (PARTITION BY table_name, row_key, content) = 1
            AND last_sweep - as_of_date > archive_after_days THEN 'ARCHIVE' ELSE 'LIVE' END AS place
    FROM stored
    JOIN stages USING (after_load)
    LEFT JOIN (
        SELECT * FROM retention_policies WHERE is_active QUALIFY policy_id = max(policy_id) OVER (PARTITION BY target_table)
    ) ON target_table = table_name
)
SELECT stage, table_name, place, count(as_of_date) AS row_count,
    min(as_of_date) AS first_date, max(as_of_date) AS last_date, CAST(sum(usd) AS DECIMAL(38, 4)) AS total_usd
FROM (
    SELECT stage, table_name, place
    FROM stages, (VALUES ('LIVE'), ('ARCHIVE')) places (place),
        (VALUES ('silver.position_transaction'), ('gold.position_transactions_fact'), ('gold.position_fact')) t (table_name)
)
LEFT JOIN placed USING (stage, table_name, place)
GROUP BY ALL
