WITH quarter_ends AS (
    SELECT last_day(DATE '2024-03-01' + to_months(CAST(3 * range AS INTEGER))) AS report_date FROM range(8)
), shares AS (
    SELECT bridge, owner_enterprise_key, owned_enterprise_key, report_date,
        arg_max(ownership_pct, effective_date) FILTER (
            CAST(timezone('UTC', _ingested_at) AS DATE) <= report_date
            AND (replaced_at IS NULL OR CAST(timezone('UTC', replaced_at) AS DATE) > report_date)
        ) AS reported_pct,
        arg_max(ownership_pct, effective_date) FILTER (replaced_at IS NULL) AS current_pct
    FROM accepted_stake_statements
    JOIN quarter_ends ON effective_date <= report_date AND coalesce(end_date, DATE 'infinity') > report_date
    GROUP BY ALL
)
SELECT *, reported_pct IS DISTINCT FROM current_pct AS is_restated
FROM shares
WHERE coalesce(reported_pct, current_pct) IS NOT NULL
