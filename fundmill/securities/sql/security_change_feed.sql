WITH snapshots (edition, cutoff) AS (
    VALUES ('old', TIMESTAMPTZ '2025-07-01 00:00:00+00'), ('new', TIMESTAMPTZ 'infinity')
), own AS (
    SELECT * FROM judged_securities JOIN snapshots ON _ingested_at < cutoff
    QUALIFY failed = '' AND row_number() OVER (
        PARTITION BY edition, security_enterprise_key ORDER BY _ingested_at DESC, _bronze_record_id DESC
    ) = 1
), market AS (
    SELECT * FROM judged_market_securities JOIN snapshots ON _ingested_at < cutoff
    QUALIFY failed = '' AND row_number() OVER (
        PARTITION BY edition, wso_security_id ORDER BY _ingested_at DESC, _bronze_record_id DESC
    ) = 1
), agreements AS (
    SELECT edition, security_enterprise_key, wso_security_id, 1 AS tier
    FROM own JOIN market USING (edition, bank_loan_id)
    UNION ALL SELECT edition, security_enterprise_key, wso_security_id, 2 FROM own JOIN market USING (edition, cusip)
    UNION ALL SELECT edition, security_enterprise_key, wso_security_id, 3 FROM own JOIN market USING (edition, isin)
    UNION ALL SELECT edition, security_enterprise_key, wso_security_id, 4
    FROM own JOIN market USING (edition, ticker, security_type)
), chosen AS (
    SELECT edition, security_enterprise_key, min(wso_security_id) AS wso_security_id,
        CASE WHEN tier = 2 AND count(*) > 1 THEN 5 ELSE tier END AS grade
    FROM agreements
    GROUP BY edition, security_enterprise_key, tier
    QUALIFY row_number() OVER (PARTITION BY edition, security_enterprise_key ORDER BY tier) = 1
), assembled AS (
    SELECT edition, security_enterprise_key, own.security_type, security_group, own.security_name, security_status,
        investment_team_enterprise_key, entity_enterprise_key, asset_enterprise_key,
        coalesce(own.bank_loan_id, market.bank_loan_id) AS bank_loan_id, coalesce(own.cusip, market.cusip) AS cusip,
        coalesce(own.isin, market.isin) AS isin, coalesce(own.ticker, market.ticker) AS ticker,
        CASE WHEN grade = 5 THEN 'AMBIGUOUS' WHEN grade < 5 THEN 'MATCHED' ELSE 'UNMATCHED' END AS match_status,
        ['BANK_LOAN_ID', 'CUSIP', 'ISIN', 'TICKER_TYPE', 'CUSIP_AMBIGUOUS'][grade] AS match_key,
        ['HIGH', 'HIGH', 'HIGH', 'MEDIUM', 'LOW'][grade] AS match_confidence
    FROM own
    LEFT JOIN chosen USING (edition, security_enterprise_key)
    LEFT JOIN market USING (edition, wso_security_id)
), cells AS (
    SELECT security_enterprise_key, column_name,
        max(cell) FILTER (edition = 'old') AS was, max(cell) FILTER (edition = 'new') AS became
    FROM assembled UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (edition, security_enterprise_key))))
    GROUP BY ALL
), compared AS (
    SELECT security_enterprise_key,
        string_agg(column_name, ',' ORDER BY column_name) FILTER (was IS DISTINCT FROM became) AS changed,
        max(was) FILTER (column_name = 'match_status') AS old_match_status,
        max(became) FILTER (column_name = 'match_status') AS new_match_status
    FROM cells GROUP BY ALL
)
SELECT security_enterprise_key,
    CASE WHEN old_match_status IS NULL THEN 'INSERT' WHEN new_match_status IS NULL THEN 'DELETE'
        ELSE 'UPDATE' END AS change_type,
    CASE WHEN change_type = 'UPDATE' THEN changed END AS changed_columns,
    old_match_status, new_match_status
FROM compared
WHERE changed IS NOT NULL
