-- uses: snapshot_log_returns
SELECT symbol, trade_date, open, high, low, close, adj_close, volume, dividend_amount, split_coefficient,
       first(log_return) OVER (PARTITION BY symbol, trade_date ORDER BY is_first, ingest_date DESC) AS log_return,
       ingest_date
FROM snapshot_log_returns
QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY symbol, trade_date)
