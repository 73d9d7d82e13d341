WITH RECURSIVE walks (start_key_id, end_key_id, hop, path) AS (
    SELECT key_id, key_id, 0, key_name FROM key_registry
    UNION ALL
    SELECT start_key_id, key_id, hop + 1, path || ' → ' || key_name
    FROM walks
    JOIN key_crosswalk ON from_key_id = end_key_id AND key_crosswalk.is_active
    JOIN key_registry ON key_id = to_key_id
    WHERE hop < 5
)
SELECT * FROM walks WHERE hop > 0
