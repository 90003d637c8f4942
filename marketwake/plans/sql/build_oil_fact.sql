-- uses: crude_prices
SELECT CAST(strftime(price_date, '%Y%m%d') AS INTEGER) AS date_sk, oil_type, price
FROM crude_prices
