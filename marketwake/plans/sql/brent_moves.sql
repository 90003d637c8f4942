-- uses: crude_prices
SELECT price_date AS trade_date, ln(price / lag(price) OVER (ORDER BY price_date)) AS move
FROM crude_prices
WHERE oil_type = 'Brent' AND price > 0
