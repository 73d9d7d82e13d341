-- Every raw portfolio row, cleaned, with the rules it fails and whether a load would examine it.
SELECT *,
    portfolio_enterprise_key IS NULL OR row_number() OVER (
        PARTITION BY portfolio_enterprise_key ORDER BY _ingested_at DESC, _bronze_record_id DESC
    ) = 1 AS examined,
    CASE WHEN portfolio_enterprise_key IS NULL THEN 'NOT_NULL_EK' ELSE concat_ws(',',
        CASE WHEN blank(portfolio_name) THEN 'PORT_NAME_NOT_EMPTY' END,
        CASE WHEN (portfolio_group_enterprise_key IN (
            SELECT portfolio_group_enterprise_key FROM conform_portfolio_group
        )) IS NOT TRUE THEN 'PORT_PG_EXISTS' END
    ) END AS failed
FROM (
    SELECT translated(portfolio_id, 'ENT-P-') AS portfolio_enterprise_key,
        trimmed(port_name) AS portfolio_name,
        nullif(trimmed(port_short_name), '') AS portfolio_short_name,
        translated(port_pg_ref, 'ENT-PG-') AS portfolio_group_enterprise_key,
        _record_id AS _bronze_record_id, _batch_id, _ingested_at
    FROM src_enterprise_raw
    WHERE _record_type = 'portfolio'
)
