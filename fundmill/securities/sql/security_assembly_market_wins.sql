SELECT own.security_enterprise_key,
    coalesce(market.bank_loan_id, own.bank_loan_id) AS bank_loan_id,
    coalesce(market.cusip, own.cusip) AS cusip,
    coalesce(market.isin, own.isin) AS isin,
    coalesce(market.ticker, own.ticker) AS ticker,
    CASE WHEN best.match_count = 1 THEN 'MATCHED' WHEN best.match_count > 1 THEN 'AMBIGUOUS'
        ELSE 'UNMATCHED' END AS match_status,
    match_key,
    CASE WHEN best.match_count = 1 THEN 'EXACT' END AS match_confidence,
    coalesce(best.match_count, 0) AS match_count
FROM own_securities own
LEFT JOIN (FROM security_match_candidates WHERE match_rank = 1) best USING (security_enterprise_key)
LEFT JOIN conform_market_security market
    ON market.wso_security_id = CASE WHEN best.match_count = 1 THEN best.wso_security_id END
