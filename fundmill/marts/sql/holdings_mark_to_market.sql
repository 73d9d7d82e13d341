WITH traded AS (
    SELECT portfolio_enterprise_key, security_enterprise_key, as_of_date,
        sum(CASE transaction_type WHEN 'BUY' THEN quantity ELSE -quantity END) AS net_quantity
    FROM transaction_daily_load
    WHERE transaction_status = 'SETTLED' AND transaction_type IN ('BUY', 'SELL') AND quantity IS NOT NULL
    GROUP BY ALL
), held AS (
    SELECT traded.*,
        sum(net_quantity) OVER (
            PARTITION BY portfolio_enterprise_key, security_enterprise_key ORDER BY as_of_date
        ) AS held_quantity,
        CASE WHEN match_status = 'MATCHED' THEN wso_security_id END AS priced_as
    FROM traded JOIN security_match_cascade USING (security_enterprise_key)
)
SELECT held.* EXCLUDE (priced_as), price_date, price_close, currency,
    CAST(held_quantity AS DOUBLE) * CAST(price_close AS DOUBLE) AS market_value
FROM held
ASOF LEFT JOIN (FROM conform_market_price WHERE price_close IS NOT NULL) closes
    ON priced_as = wso_security_id AND as_of_date >= price_date
