SELECT * FROM conform_market_price
