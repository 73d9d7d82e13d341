-- The positions that the size model scores, with what plain means of earlier positions would predict.
WITH sizes AS (
    SELECT p.portfolio_enterprise_key, p.entity_enterprise_key, security_enterprise_key, as_of_date, transaction_type,
        security_type, ln(abs(transaction_amount_usd)) AS log_size
    FROM position_summary_load p
    JOIN own_securities USING (security_enterprise_key)
    WHERE transaction_amount_usd <> 0
)
SELECT * EXCLUDE (security_type), coalesce(
        avg(log_size) FILTER (as_of_date < DATE '2025-07-01') OVER (PARTITION BY transaction_type, security_type),
        avg(log_size) FILTER (as_of_date < DATE '2025-07-01') OVER ()
    ) AS baseline
FROM sizes
QUALIFY as_of_date >= DATE '2025-07-01'
