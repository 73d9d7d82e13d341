-- Every accepted delivery of a stake, known until the stake's next accepted one.
WITH judged AS (
    SELECT 'PORTFOLIO_ENTITY' AS bridge, portfolio_enterprise_key AS owner_enterprise_key,
        entity_enterprise_key AS owned_enterprise_key,
        effective_date, end_date, ownership_pct, _ingested_at, _bronze_record_id, failed
    FROM judged_portfolio_stakes
    UNION ALL SELECT 'ENTITY_ASSET', entity_enterprise_key, asset_enterprise_key,
        effective_date, end_date, ownership_pct, _ingested_at, _bronze_record_id, failed
    FROM judged_asset_stakes
), deciding AS (
    SELECT * FROM judged
    QUALIFY row_number() OVER (
        PARTITION BY bridge, owner_enterprise_key, owned_enterprise_key, effective_date, _ingested_at
        ORDER BY _bronze_record_id DESC
    ) = 1
)
SELECT *, lead(_ingested_at) OVER (
    PARTITION BY bridge, owner_enterprise_key, owned_enterprise_key, effective_date ORDER BY _ingested_at
) AS replaced_at
FROM deciding
WHERE failed = ''
