SELECT stm_transaction_id, CAST(CAST('0x' || md5(stm_transaction_id)[1:8] AS BIGINT) % 100 AS INTEGER) AS bucket,
    transaction_type, as_of_date, transaction_amount_usd
FROM conform_transaction
WHERE bucket < CASE transaction_type
    WHEN 'BUY' THEN 12 WHEN 'FEE' THEN 8 WHEN 'SELL' THEN 6 WHEN 'DIVIDEND' THEN 6
    WHEN 'REVALUATION' THEN 4 WHEN 'INTEREST' THEN 4 END
