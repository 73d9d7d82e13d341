WITH accepted AS (
    SELECT * EXCLUDE (_batch_id, _ingested_at, examined, failed),
        _ingested_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AS later,
        to_json(struct_pack(
            asset_name, asset_short_name, asset_legal_name, asset_type, asset_subtype, asset_status,
            location_country, location_region, acquisition_date, last_valuation_date, last_valuation_amount,
            last_valuation_currency
        )) AS content
    FROM judged_assets
    QUALIFY failed = '' AND row_number() OVER (
        PARTITION BY asset_enterprise_key, later ORDER BY _ingested_at DESC, _bronze_record_id DESC
    ) = 1
), actions AS (
    SELECT asset_enterprise_key,
        CASE WHEN bool_and(later) THEN 'INSERT' WHEN NOT bool_or(later) THEN 'KEPT'
            WHEN count(DISTINCT content) = 2 THEN 'UPDATE' ELSE 'UNCHANGED' END AS action
    FROM accepted GROUP BY ALL
)
SELECT * EXCLUDE (later, content)
FROM actions JOIN accepted USING (asset_enterprise_key)
WHERE later = (action IN ('INSERT', 'UPDATE'))
