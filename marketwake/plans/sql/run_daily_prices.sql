-- uses: snapshot_log_returns, ticker_keys
WITH runs AS (
    SELECT CAST(day AS DATE) AS run_date, symbol, ticker_sk,
           (SELECT max(ingest_date) FROM price_bars b WHERE b.symbol = k.symbol AND ingest_date <= day) AS snapshot_date
    FROM generate_series(DATE '2026-07-03', DATE '2026-07-06', INTERVAL 1 DAY) days(day), ticker_keys k
), loads AS (
    SELECT run_date, symbol, first(close ORDER BY ingest_date DESC) AS close,
           first(log_return ORDER BY is_first, ingest_date DESC) AS log_return
    FROM runs JOIN snapshot_log_returns USING (symbol)
    WHERE trade_date = run_date - 1 AND ingest_date <= run_date
      AND try_cast(CAST(ticker_sk AS HUGEINT) * 1000000000 + 20260705 AS BIGINT) IS NOT NULL
    GROUP BY ALL
), outcomes AS (
    SELECT *,
           (SELECT count(*) FROM snapshot_log_returns s WHERE s.symbol = r.symbol AND ingest_date = snapshot_date)
               AS bars_merged
    FROM runs r
)
SELECT run_date, symbol,
       CASE WHEN snapshot_date IS DISTINCT FROM run_date THEN 'not_landed' WHEN bars_merged = 0 THEN 'no_bars'
            ELSE 'ok' END AS status,
       snapshot_date, bars_merged, loads.symbol IS NOT NULL AS loaded, close, log_return,
       bool_or(status <> 'ok') OVER (PARTITION BY run_date) AS run_failed
FROM outcomes LEFT JOIN loads USING (run_date, symbol)
