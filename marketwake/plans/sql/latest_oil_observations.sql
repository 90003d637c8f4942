-- uses: current_oil_prices
SELECT product, price_date,
       CAST(row_number() OVER (PARTITION BY product ORDER BY price_date DESC) AS INTEGER) AS recency, price
FROM current_oil_prices
QUALIFY recency <= 100
