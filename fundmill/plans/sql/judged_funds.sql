-- Every raw fund row, cleaned, with the rules it fails and whether a load would examine it.
SELECT *,
    portfolio_group_enterprise_key IS NULL OR row_number() OVER (
        PARTITION BY portfolio_group_enterprise_key ORDER BY _ingested_at DESC, _bronze_record_id DESC
    ) = 1 AS examined,
    CASE WHEN portfolio_group_enterprise_key IS NULL THEN 'NOT_NULL_EK' ELSE concat_ws(',',
        CASE WHEN blank(portfolio_group_name) THEN 'PG_NAME_NOT_EMPTY' END,
        CASE WHEN (investment_team_enterprise_key IN (
            SELECT investment_team_enterprise_key FROM conform_investment_team
        )) IS NOT TRUE THEN 'PG_TEAM_EXISTS' END
    ) END AS failed
FROM (
    SELECT translated(portfolio_group_id, 'ENT-PG-') AS portfolio_group_enterprise_key,
        trimmed(pg_name) AS portfolio_group_name,
        nullif(trimmed(pg_short_name), '') AS portfolio_group_short_name,
        pg_description AS portfolio_group_description,
        translated(pg_team_ref, 'ENT-IT-') AS investment_team_enterprise_key,
        read_integer(vintage_year, INTEGER) AS vintage_year,
        trimmed(strategy) AS strategy,
        read_decimal(committed_capital, 18, 2) AS committed_capital,
        upper(trimmed(committed_capital_ccy)) AS committed_capital_currency,
        upper(trimmed(fund_status)) AS fund_status,
        _record_id AS _bronze_record_id, _batch_id, _ingested_at
    FROM src_enterprise_raw
    WHERE _record_type = 'portfolio_group'
)
