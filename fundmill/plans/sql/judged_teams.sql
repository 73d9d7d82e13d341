-- Every raw team row, cleaned, with the rules it fails and whether a load would examine it.
SELECT *,
    investment_team_enterprise_key IS NULL OR row_number() OVER (
        PARTITION BY investment_team_enterprise_key ORDER BY _ingested_at DESC, _bronze_record_id DESC
    ) = 1 AS examined,
    CASE WHEN investment_team_enterprise_key IS NULL THEN 'NOT_NULL_EK' ELSE concat_ws(',',
        CASE WHEN start_date IS NULL THEN 'START_DATE_VALID' END,
        CASE WHEN blank(investment_team_name) THEN 'TEAM_NAME_NOT_EMPTY' END
    ) END AS failed
FROM (
    SELECT translated(investment_team_id, 'ENT-IT-') AS investment_team_enterprise_key,
        trimmed(team_name) AS investment_team_name,
        nullif(trimmed(team_short_name), '') AS investment_team_short_name,
        read_date(start_date) AS start_date,
        read_date(stop_date) AS stop_date,
        _record_id AS _bronze_record_id, _batch_id, _ingested_at
    FROM src_enterprise_raw
    WHERE _record_type = 'investment_team'
)
