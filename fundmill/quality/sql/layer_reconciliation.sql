WITH delivered AS (
    SELECT * FROM judged_transactions WHERE examined
), layers AS (
    SELECT 'source' AS layer, as_of_date, transaction_amount_usd AS usd FROM delivered
    UNION ALL SELECT 'rejected', as_of_date, transaction_amount_usd
    FROM delivered ANTI JOIN conform_transaction USING (stm_transaction_id)
    UNION ALL SELECT 'unresolved', as_of_date, transaction_amount_usd
    FROM conform_transaction ANTI JOIN transaction_daily_load ON stm_transaction_id = source_system_transaction_id
    UNION ALL SELECT 'fact', as_of_date, transaction_amount_usd FROM transaction_daily_load
    UNION ALL SELECT 'position', as_of_date, transaction_amount_usd FROM position_summary_load
)
SELECT coalesce(strftime(as_of_date, '%Y-%m'), 'UNDATED') AS month,
    count(*) FILTER (layer = 'source') AS source_count,
    coalesce(sum(usd) FILTER (layer = 'source'), 0) AS source_usd,
    count(*) FILTER (layer = 'rejected') AS rejected_count,
    coalesce(sum(usd) FILTER (layer = 'rejected'), 0) AS rejected_usd,
    count(*) FILTER (layer = 'unresolved') AS unresolved_count,
    coalesce(sum(usd) FILTER (layer = 'unresolved'), 0) AS unresolved_usd,
    count(*) FILTER (layer = 'fact') AS fact_count,
    coalesce(sum(usd) FILTER (layer = 'fact'), 0) AS fact_usd,
    count(*) FILTER (layer = 'position') AS position_count,
    coalesce(sum(usd) FILTER (layer = 'position'), 0) AS position_usd
FROM layers
GROUP BY 1
