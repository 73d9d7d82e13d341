SELECT crosswalk_id, source_value, raw_table, raw_column,
    CASE WHEN starts_with(source_value, strip_prefix)
        THEN add_prefix || substr(source_value, length(strip_prefix) + 1) END AS enterprise_key,
    row_count
FROM key_crosswalk
JOIN key_registry ON key_id = from_key_id
JOIN counted_raw_values USING (raw_table, raw_column)
WHERE key_crosswalk.is_active AND strip_prefix IS NOT NULL AND add_prefix IS NOT NULL
