-- Without the surrogate keys, whose values are open.
SELECT * EXCLUDE (match_status, match_key, match_confidence, _bronze_record_id)
FROM conform_security
SEMI JOIN conform_investment_team USING (investment_team_enterprise_key)
SEMI JOIN conform_entity USING (entity_enterprise_key)
SEMI JOIN conform_asset USING (asset_enterprise_key)
