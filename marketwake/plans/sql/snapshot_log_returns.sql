-- uses: snapshot_bars
WITH one_per_date AS (
    SELECT *
    FROM snapshot_bars
    WHERE trade_date IS NOT NULL
    QUALIFY row_pos = max(row_pos) OVER (PARTITION BY symbol, ingest_date, trade_date)
), ratios AS (
    SELECT *, adj_close / lag(adj_close) OVER snapshot AS ratio, row_number() OVER snapshot = 1 AS is_first
    FROM one_per_date
    WINDOW snapshot AS (PARTITION BY symbol, ingest_date ORDER BY trade_date)
), rounded AS (
    SELECT *,
           [try_cast(CAST(x AS VARCHAR) AS DECIMAL(38, 24))
            FOR x IN [open, high, low, close, adj_close, dividends, stock_splits]] AS exact,
           [try_cast(if(abs(x) % 0.000002 = 0.0000005, trunc(x, 6), round(x, 6)) AS DECIMAL(18, 6))
            FOR x IN exact] AS even
    FROM ratios
)
SELECT symbol, ingest_date, trade_date,
       even[1] AS open, even[2] AS high, even[3] AS low, even[4] AS close, even[5] AS adj_close, volume,
       even[6] AS dividend_amount, even[7] AS split_coefficient,
       CASE WHEN ratio > 0 AND isfinite(ratio) THEN CAST(ln(ratio) AS DECIMAL(18, 8)) END AS log_return,
       is_first
FROM rounded
