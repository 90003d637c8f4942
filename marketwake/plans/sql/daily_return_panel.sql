-- uses: named_bars, market_returns, brent_moves
SELECT ticker, trade_date, sector, subsector, is_benchmark, open, high, low, close, volume, log_return, market_return,
       CAST(move AS DECIMAL(18, 8)) AS brent_return
FROM named_bars LEFT JOIN market_returns USING (trade_date) LEFT JOIN brent_moves USING (trade_date)
