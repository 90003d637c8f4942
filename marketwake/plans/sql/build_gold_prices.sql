-- uses: refresh_silver_prices, ticker_keys
SELECT try_cast(CAST(ticker_sk AS HUGEINT) * 1000000000 + date_sk AS BIGINT) AS price_sk,
       ticker_sk, date_sk, trade_date, open, high, low, close, adj_close, volume, log_return,
       TIMESTAMPTZ '2026-07-06 12:00:00+00' AS ingest_timestamp, 'yfinance' AS source
FROM (SELECT *, CAST(strftime(trade_date, '%Y%m%d') AS INTEGER) AS date_sk FROM refresh_silver_prices)
JOIN ticker_keys USING (symbol)
WHERE price_sk IS NOT NULL
