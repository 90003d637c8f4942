-- uses: current_oil_prices
-- Prices become whole millionths, so that ties are rounded exactly.
WITH moves AS (
    SELECT *, [[lag(p, 2) OVER series, p], [lag(p, 1) OVER series, p],
               [p, lead(p, 1) OVER series], [p, lead(p, 2) OVER series]] AS pairs
    FROM (SELECT *, CAST(CAST(price AS DECIMAL(30, 6)) * 1000000 AS HUGEINT) AS p FROM current_oil_prices)
    WINDOW series AS (PARTITION BY product ORDER BY price_date)
), changes AS (
    SELECT *, [CAST(CAST((x[2] - x[1]) * 10000000 // nullif(x[1], 0) AS DECIMAL(30, 0)) * 0.00001 AS DECIMAL(28, 4))
               FOR x IN pairs] AS pct
    FROM moves
)
SELECT product, price_date, price,
       pct[1] AS pct_change_minus2d, pct[2] AS pct_change_minus1d, pct[3] AS pct_change_1d, pct[4] AS pct_change_2d
FROM changes
