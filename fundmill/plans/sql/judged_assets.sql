-- Every raw asset row, cleaned, with the rule it fails and whether a load would examine it.
SELECT *,
    asset_enterprise_key IS NULL OR row_number() OVER (
        PARTITION BY asset_enterprise_key ORDER BY _ingested_at DESC, _bronze_record_id DESC
    ) = 1 AS examined,
    CASE WHEN asset_enterprise_key IS NULL THEN 'NOT_NULL_EK'
        WHEN blank(asset_name) THEN 'ASSET_NAME_NOT_EMPTY'
        WHEN blank(asset_type) THEN 'ASSET_TYPE_NOT_EMPTY'
        ELSE '' END AS failed
FROM (
    SELECT translated(asset_id, 'SAM-A-') AS asset_enterprise_key,
        trimmed(asset_name) AS asset_name,
        nullif(trimmed(asset_short_name), '') AS asset_short_name,
        nullif(trimmed(asset_legal_name), '') AS asset_legal_name,
        upper(trimmed(asset_type)) AS asset_type,
        upper(trimmed(asset_subtype)) AS asset_subtype,
        upper(trimmed(asset_status)) AS asset_status,
        trimmed(location_country) AS location_country,
        trimmed(location_region) AS location_region,
        read_date(acquisition_date) AS acquisition_date,
        read_date(last_valuation_date) AS last_valuation_date,
        read_decimal(last_valuation_amount, 18, 2) AS last_valuation_amount,
        upper(trimmed(last_valuation_currency)) AS last_valuation_currency,
        _record_id AS _bronze_record_id, _batch_id, _ingested_at
    FROM src_asset_mgmt_raw
)
