SELECT key_name, key_id, source_system_id, count(*) OVER (PARTITION BY key_name) AS candidate_count,
    candidate_count > 1 AS is_ambiguous
FROM key_registry
WHERE is_active
QUALIFY row_number() OVER (PARTITION BY key_name ORDER BY source_system_id, key_id) = 1
