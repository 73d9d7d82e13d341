SELECT own.* EXCLUDE (_bronze_record_id) REPLACE (
        coalesce(own.bank_loan_id, market.bank_loan_id) AS bank_loan_id,
        coalesce(own.cusip, market.cusip) AS cusip,
        coalesce(own.isin, market.isin) AS isin,
        coalesce(own.ticker, market.ticker) AS ticker
    ),
    match_status, match_key, match_confidence, own._bronze_record_id
FROM own_securities own
JOIN security_match_cascade USING (security_enterprise_key)
LEFT JOIN conform_market_security market USING (wso_security_id)
