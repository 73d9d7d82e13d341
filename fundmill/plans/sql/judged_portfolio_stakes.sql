-- Every raw stake in an entity, cleaned, with the rules it fails and whether a load would examine it.
SELECT * EXCLUDE (owner_found, owned_found),
    portfolio_enterprise_key IS NULL OR entity_enterprise_key IS NULL OR effective_date IS NULL OR row_number() OVER (
        PARTITION BY portfolio_enterprise_key, entity_enterprise_key, effective_date
        ORDER BY _ingested_at DESC, _bronze_record_id DESC
    ) = 1 AS examined,
    concat_ws(',',
        CASE WHEN portfolio_enterprise_key IS NULL OR entity_enterprise_key IS NULL THEN 'KEY_TRANSLATION' END,
        CASE WHEN effective_date IS NULL THEN 'EFFECTIVE_DATE_VALID' END,
        CASE WHEN portfolio_enterprise_key IS NOT NULL AND NOT owner_found THEN 'PE_PORTFOLIO_EXISTS' END,
        CASE WHEN owner_found AND entity_enterprise_key IS NOT NULL AND NOT owned_found THEN 'PE_ENTITY_EXISTS' END,
        CASE WHEN ownership_pct IS NULL OR ownership_pct <= 0 OR ownership_pct > 1 THEN 'PE_PCT_RANGE' END,
        CASE WHEN end_date <= effective_date THEN 'PE_DATE_VALID' END
    ) AS failed
FROM (
    SELECT translated(portfolio_ref, 'SEM-P-') AS portfolio_enterprise_key,
        translated(entity_ref, 'SEM-E-') AS entity_enterprise_key,
        read_date(effective_date) AS effective_date,
        read_decimal(ownership_pct, 5, 4) AS ownership_pct,
        read_date(end_date) AS end_date,
        ownership_id AS src_ownership_id,
        _record_id AS _bronze_record_id, _batch_id, _ingested_at,
        translated(portfolio_ref, 'SEM-P-') IN (SELECT portfolio_enterprise_key FROM conform_portfolio) AS owner_found,
        translated(entity_ref, 'SEM-E-') IN (SELECT entity_enterprise_key FROM conform_entity) AS owned_found
    FROM src_entity_mgmt_raw
    WHERE _record_type = 'portfolio_entity_ownership'
)
