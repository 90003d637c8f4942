-- uses: snapshot_bars
SELECT symbol, ingest_date,
       CAST(row_number() OVER (PARTITION BY symbol, ingest_date ORDER BY row_pos) - 1 AS INTEGER) AS bar_pos,
       min(start_date) OVER snapshot AS start_date,
       count(*) OVER snapshot AS row_count,
       date_text, open, high, low, close, adj_close, volume, dividends, stock_splits
FROM snapshot_bars
WINDOW snapshot AS (PARTITION BY symbol, ingest_date)
