-- The history and the period since July 2025 are two loads, each of which accepts at most one version of a record.
WITH delivered (table_name, business_key, _ingested_at, _bronze_record_id, failed, whole) AS (
    SELECT 'silver.investment_team', investment_team_enterprise_key, _ingested_at, _bronze_record_id, failed, to_json(r)
    FROM judged_teams r
    UNION ALL SELECT 'silver.entity', entity_enterprise_key, _ingested_at, _bronze_record_id, failed, to_json(r)
    FROM judged_entities r
    UNION ALL SELECT 'silver.asset', asset_enterprise_key, _ingested_at, _bronze_record_id, failed, to_json(r)
    FROM judged_assets r
    UNION ALL SELECT 'silver.ws_online_security', wso_security_id, _ingested_at, _bronze_record_id, failed, to_json(r)
    FROM judged_market_securities r
), accepted AS (
    SELECT *, json_merge_patch(
        whole, '{"_ingested_at": null, "_bronze_record_id": null, "_batch_id": null, "examined": null}'
    ) AS content
    FROM delivered
    QUALIFY failed = '' AND row_number() OVER (
        PARTITION BY table_name, business_key, _ingested_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
        ORDER BY _ingested_at DESC, _bronze_record_id DESC
    ) = 1
), dated AS (
    SELECT table_name, business_key,
        if(count(DISTINCT content) = 1, min(_ingested_at), max(_ingested_at)) AS changed_at,
        max(_ingested_at) AS confirmed_at
    FROM accepted GROUP BY ALL
)
SELECT *, CAST(DATE '2025-12-31' - CAST(timezone('UTC', confirmed_at) AS DATE) AS INTEGER) AS days_unconfirmed,
    CASE WHEN days_unconfirmed > 180 THEN 'STALE'
        WHEN DATE '2025-12-31' - CAST(timezone('UTC', changed_at) AS DATE) > 180 THEN 'CONFIRMED'
        ELSE 'CHANGED' END AS status
FROM dated
