WITH RECURSIVE chains (visited, mappings) AS (
    SELECT DISTINCT [from_key_id], CAST([] AS BIGINT[]) FROM key_crosswalk
    UNION ALL
    SELECT list_append(visited, to_key_id), list_append(mappings, crosswalk_id)
    FROM chains
    JOIN key_crosswalk ON from_key_id = visited[-1]
    WHERE is_active AND NOT list_contains(visited, to_key_id) AND len(mappings) < 5
)
SELECT visited[1] AS from_key_id, visited[-1] AS to_key_id, CAST(len(mappings) AS INTEGER) AS hop_count,
    '[' || array_to_string(mappings, ',') || ']' AS path_crosswalk_ids
FROM chains
WHERE len(mappings) > 0
