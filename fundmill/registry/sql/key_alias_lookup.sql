WITH lists AS (
    SELECT key_id, key_name, TRY_CAST(key_aliases AS JSON) AS entries FROM key_registry WHERE is_active
), aliases AS (
    SELECT DISTINCT unnest(json_extract_string(entries, '$[*]')) AS alias, key_id, key_name
    FROM lists
    WHERE json_type(entries) = 'ARRAY'
)
SELECT *, count(*) OVER (PARTITION BY alias) AS keys_sharing FROM aliases WHERE alias IS NOT NULL
