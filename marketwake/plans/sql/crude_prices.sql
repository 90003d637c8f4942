-- uses: current_oil_prices
SELECT price_date, if(product = 'EPCBRENT', 'Brent', 'WTI') AS oil_type, price
FROM current_oil_prices
WHERE product IN ('EPCBRENT', 'EPCWTI') AND year(price_date) BETWEEN 2025 AND 2030
