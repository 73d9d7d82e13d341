SELECT wso_security_id, security_type, security_name, status
FROM conform_market_security
ANTI JOIN security_match_candidates USING (wso_security_id)
