-- uses: refresh_silver_prices
WITH factors AS (
    SELECT *, (SELECT coalesce(product(s.split_coefficient), 1)
               FROM refresh_silver_prices s
               WHERE s.symbol = b.symbol AND s.split_coefficient > 0 AND s.trade_date <= DATE '2026-07-06'
                 AND s.trade_date > b.ingest_date AND s.trade_date > b.trade_date) AS split_factor
    FROM refresh_silver_prices b
)
SELECT symbol, trade_date, split_factor,
       close / split_factor AS restated_close, volume * split_factor AS restated_volume
FROM factors
