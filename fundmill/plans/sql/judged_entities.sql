-- Every raw entity row, cleaned, with the rules it fails and whether a load would examine it.
SELECT *,
    entity_enterprise_key IS NULL OR row_number() OVER (
        PARTITION BY entity_enterprise_key ORDER BY _ingested_at DESC, _bronze_record_id DESC
    ) = 1 AS examined,
    concat_ws(',',
        CASE WHEN blank(entity_name) THEN 'ENTITY_NAME_NOT_EMPTY' END,
        CASE WHEN entity_enterprise_key IS NULL THEN 'NOT_NULL_EK' END
    ) AS failed
FROM (
    SELECT translated(entity_id, 'SEM-E-') AS entity_enterprise_key,
        trimmed(entity_name) AS entity_name,
        nullif(trimmed(entity_short_name), '') AS entity_short_name,
        nullif(trimmed(entity_legal_name), '') AS entity_legal_name,
        upper(trimmed(entity_type)) AS entity_type,
        upper(trimmed(entity_status)) AS entity_status,
        trimmed(incorporation_jurisdiction) AS incorporation_jurisdiction,
        read_date(incorporation_date) AS incorporation_date,
        _record_id AS _bronze_record_id, _batch_id, _ingested_at
    FROM src_entity_mgmt_raw
    WHERE _record_type = 'entity'
)
