SELECT wso_security_id, security_name, status, count(price_date) AS price_count,
    min(price_date) AS first_price_date, max(price_date) AS last_price_date,
    first(price_close ORDER BY price_date DESC) AS last_close
FROM conform_market_security
LEFT JOIN conform_market_price USING (wso_security_id)
GROUP BY ALL
