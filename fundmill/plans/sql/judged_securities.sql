-- Every raw row of the firm's securities, cleaned, with the rules it fails and whether a load would examine it.
SELECT *,
    security_enterprise_key IS NULL OR row_number() OVER (
        PARTITION BY security_enterprise_key ORDER BY _ingested_at DESC, _bronze_record_id DESC
    ) = 1 AS examined,
    trim(concat_ws(',',
        CASE WHEN security_enterprise_key IS NULL THEN 'NOT_NULL_EK' END,
        CASE WHEN security_type IN (
            'EQUITY', 'SENIOR_DEBT', 'MEZZANINE', 'SUBORDINATED_DEBT', 'CONVERTIBLE', 'PREFERRED',
            'DERIVATIVE', 'WARRANT', 'OPTION'
        ) THEN concat_ws(',',
            CASE WHEN investment_team_enterprise_key IS NULL THEN 'SEC_HAS_TEAM' END,
            CASE WHEN entity_enterprise_key IS NULL THEN 'SEC_HAS_ENTITY' END,
            CASE WHEN asset_enterprise_key IS NULL THEN 'SEC_HAS_ASSET' END
        ) ELSE 'SEC_TYPE_VALID' END
    ), ',') AS failed
FROM (
    SELECT translated(security_id, 'SSM-SEC-') AS security_enterprise_key,
        upper(trimmed(security_type)) AS security_type,
        trimmed(security_group) AS security_group,
        trimmed(security_name) AS security_name,
        coalesce(upper(trimmed(security_status)), 'ACTIVE') AS security_status,
        translated(team_ref, 'SSM-IT-') AS investment_team_enterprise_key,
        translated(entity_ref, 'SSM-E-') AS entity_enterprise_key,
        translated(asset_ref, 'SSM-A-') AS asset_enterprise_key,
        nullif(trimmed(bank_loan_id), '') AS bank_loan_id,
        nullif(trimmed(cusip), '') AS cusip,
        nullif(trimmed(isin), '') AS isin,
        nullif(trimmed(ticker), '') AS ticker,
        _record_id AS _bronze_record_id, _batch_id, _ingested_at
    FROM src_security_mgmt_raw
)
