-- The books are closed before July 2025, and hold what was delivered by then.
WITH accepted AS (
    SELECT *, _ingested_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AS later, as_of_date < DATE '2025-07-01' AS closed
    FROM judged_transactions
    QUALIFY failed = '' AND row_number() OVER (
        PARTITION BY stm_transaction_id, later ORDER BY _ingested_at DESC, _bronze_record_id DESC
    ) = 1
)
SELECT n.stm_transaction_id,
    CASE WHEN o.closed IS NULL THEN 'BACKDATED' WHEN n.closed AND o.closed THEN 'AMENDED'
        WHEN n.closed THEN 'MOVED_IN' ELSE 'MOVED_OUT' END AS change_type,
    CASE WHEN o.closed IS NOT NULL THEN coalesce(array_to_string(list_filter(
        ['as_of_date', 'base_fx_rate', 'entity_enterprise_key', 'order_date', 'order_id', 'order_status',
            'portfolio_enterprise_key', 'quantity', 'security_enterprise_key', 'transaction_amount_local',
            'transaction_amount_portfolio', 'transaction_amount_usd', 'transaction_category', 'transaction_status',
            'transaction_type'],
        lambda name: json_extract_string(to_json(n), name) IS DISTINCT FROM json_extract_string(to_json(o), name)
    ), ','), '') END AS changed_columns,
    o.as_of_date AS stored_date, n.as_of_date AS delivered_date,
    o.transaction_amount_usd AS stored_usd, n.transaction_amount_usd AS delivered_usd,
    CAST(CAST(if(n.closed, coalesce(delivered_usd, 0), 0) AS DECIMAL(19, 4))
        - if(o.closed, coalesce(stored_usd, 0), 0) AS DECIMAL(19, 4)) AS closed_usd_effect
FROM accepted n
LEFT JOIN (SELECT * FROM accepted WHERE NOT later) o ON o.stm_transaction_id = n.stm_transaction_id
WHERE n.later AND (n.closed OR o.closed) AND changed_columns IS DISTINCT FROM ''
