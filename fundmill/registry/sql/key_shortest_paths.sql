-- Of equally short routes, the one with the least list of ids.
WITH RECURSIVE steps AS (
    SELECT from_key_id AS here, to_key_id AS there, crosswalk_id FROM key_crosswalk WHERE is_active
    UNION ALL SELECT to_key_id, from_key_id, crosswalk_id FROM key_crosswalk WHERE is_active AND bidirectional
), chains (visited, mappings) AS (
    SELECT DISTINCT [here], CAST([] AS BIGINT[]) FROM steps
    UNION ALL
    SELECT list_append(visited, there), list_append(mappings, crosswalk_id)
    FROM chains
    JOIN steps ON here = visited[-1]
    WHERE NOT list_contains(visited, there) AND len(mappings) < 5
)
SELECT visited[1] AS from_key_id, visited[-1] AS to_key_id, CAST(len(mappings) AS INTEGER) AS hop_count,
    '[' || array_to_string(mappings, ',') || ']' AS path_crosswalk_ids
FROM chains
WHERE len(mappings) > 0
QUALIFY row_number() OVER (PARTITION BY from_key_id, to_key_id ORDER BY hop_count, mappings) = 1
