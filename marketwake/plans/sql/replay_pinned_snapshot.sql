-- uses: refresh_silver_prices, snapshot_log_returns
WITH pinned AS (SELECT * FROM snapshot_log_returns WHERE ingest_date = DATE '2026-05-03')
SELECT * FROM refresh_silver_prices ANTI JOIN pinned USING (symbol, trade_date)
UNION ALL BY NAME
SELECT p.* EXCLUDE (is_first, log_return), if(p.is_first, s.log_return, p.log_return) AS log_return
FROM pinned p JOIN refresh_silver_prices s USING (symbol, trade_date)
