-- Without the surrogate keys, whose values are open.
WITH accepted AS (
    SELECT * EXCLUDE (_bronze_record_id, _batch_id, _ingested_at, examined, failed),
        CASE WHEN _ingested_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 1 ELSE 2 END AS run
    FROM judged_entities
    QUALIFY failed = '' AND row_number() OVER (
        PARTITION BY entity_enterprise_key, run ORDER BY _ingested_at DESC, _bronze_record_id DESC
    ) = 1
), written AS (
    SELECT * EXCLUDE (run), min(run) AS modified_in_run FROM accepted GROUP BY ALL
)
SELECT entity_enterprise_key, min(modified_in_run) OVER (PARTITION BY entity_enterprise_key) AS created_in_run,
    modified_in_run, entity_name, entity_type, entity_status
FROM written
QUALIFY row_number() OVER (PARTITION BY entity_enterprise_key ORDER BY modified_in_run DESC) = 1
