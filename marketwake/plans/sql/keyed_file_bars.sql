-- uses: scan_price_files, ticker_keys
WITH one_per_date AS (
    SELECT *
    FROM scan_price_files
    WHERE trade_date IS NOT NULL
    QUALIFY bar_pos = max(bar_pos) OVER (PARTITION BY file_id, trade_date)
), ratios AS (
    SELECT *, adj_close / lag(adj_close) OVER snapshot AS ratio, row_number() OVER snapshot = 1 AS is_first
    FROM one_per_date
    WINDOW snapshot AS (PARTITION BY file_id ORDER BY trade_date)
), rounded AS (
    SELECT *, CAST(strftime(trade_date, '%Y%m%d') AS INTEGER) AS date_sk,
           [try_cast(CAST(x AS VARCHAR) AS DECIMAL(38, 24)) FOR x IN [open, high, low, close, adj_close]] AS exact,
           [try_cast(if(abs(x) % 0.000002 = 0.0000005, trunc(x, 6), round(x, 6)) AS DECIMAL(18, 6))
            FOR x IN exact] AS even
    FROM ratios
)
SELECT try_cast(CAST(ticker_sk AS HUGEINT) * 1000000000 + date_sk AS BIGINT) AS price_sk,
       ticker_sk, date_sk, trade_date,
       even[1] AS open, even[2] AS high, even[3] AS low, even[4] AS close, even[5] AS adj_close, volume,
       CASE WHEN ratio > 0 AND isfinite(ratio) THEN CAST(ln(ratio) AS DECIMAL(18, 8)) END AS log_return,
       ingest_date, file_id, is_first
FROM rounded JOIN ticker_keys USING (symbol)
WHERE price_sk IS NOT NULL
