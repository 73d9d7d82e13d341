WITH closes AS (
    SELECT wso_security_id, price_date, price_close,
        lead(price_date) OVER (PARTITION BY wso_security_id ORDER BY price_date) AS next_date
    FROM conform_market_price
    WHERE price_close IS NOT NULL AND isodow(price_date) <= 5
), days_between AS (
    SELECT *, price_date + CAST(unnest(range(1, next_date - price_date)) AS INTEGER) AS missing FROM closes
)
SELECT wso_security_id, min(missing) AS gap_start, max(missing) AS gap_end,
    CAST(count(*) AS INTEGER) AS missing_days, price_close AS last_close
FROM days_between
WHERE isodow(missing) <= 5
GROUP BY wso_security_id, price_date, price_close
