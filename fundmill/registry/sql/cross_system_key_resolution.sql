-- Every value is carried along every loop-free route, and the shortest route with the least ids is kept.
WITH RECURSIVE rules AS (
    SELECT * FROM key_crosswalk WHERE is_active AND strip_prefix IS NOT NULL AND add_prefix IS NOT NULL
), steps (here, there, crosswalk_id, old_prefix, new_prefix) AS (
    SELECT from_key_id, to_key_id, crosswalk_id, strip_prefix, add_prefix FROM rules
    UNION ALL SELECT to_key_id, from_key_id, crosswalk_id, add_prefix, strip_prefix FROM rules WHERE bidirectional
), carried (visited, mappings, source_value, target_value, row_count) AS (
    SELECT [key_id], CAST([] AS BIGINT[]), source_value, source_value, row_count
    FROM key_registry
    JOIN counted_raw_values USING (raw_table, raw_column)
    WHERE key_type = 'FOREIGN'
    UNION ALL
    SELECT list_append(visited, there), list_append(mappings, crosswalk_id), source_value,
        CASE WHEN starts_with(target_value, old_prefix)
            THEN new_prefix || substr(target_value, length(old_prefix) + 1) END,
        row_count
    FROM carried
    JOIN steps ON here = visited[-1]
    WHERE NOT list_contains(visited, there) AND len(mappings) < 5
)
SELECT visited[1] AS from_key_id, key_id AS to_key_id, carried.source_value,
    '[' || array_to_string(mappings, ',') || ']' AS path_crosswalk_ids,
    target_value, known.source_value IS NOT NULL AS found, carried.row_count
FROM carried
JOIN key_registry goal ON key_id = visited[-1] AND key_type = 'PRIMARY'
SEMI JOIN counted_raw_values USING (raw_table, raw_column)
LEFT JOIN counted_raw_values known
    ON known.raw_table = goal.raw_table AND known.raw_column = goal.raw_column AND known.source_value = target_value
QUALIFY rank() OVER (PARTITION BY from_key_id, to_key_id ORDER BY len(mappings), mappings) = 1
