WITH instants AS (
    SELECT *, to_json(struct_pack(
        entity_name, entity_short_name, entity_legal_name, entity_type, entity_status,
        incorporation_jurisdiction, incorporation_date
    )) AS content
    FROM judged_entities
    WHERE failed = ''
    QUALIFY row_number() OVER (PARTITION BY entity_enterprise_key, _ingested_at ORDER BY _bronze_record_id DESC) = 1
), changes AS (
    SELECT * FROM instants
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY entity_enterprise_key ORDER BY _ingested_at)
)
SELECT entity_enterprise_key, CAST(row_number() OVER in_time AS INTEGER) AS version_number,
    entity_name, entity_short_name, entity_legal_name, entity_type, entity_status,
    incorporation_jurisdiction, incorporation_date,
    _ingested_at AS valid_from, lead(_ingested_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY entity_enterprise_key ORDER BY _ingested_at)
