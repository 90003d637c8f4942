-- uses: named_bars
WITH paths AS (
    SELECT *, CAST(date_trunc('month', trade_date) AS DATE) AS month_start,
           sum(coalesce(log_return, 0)) OVER (PARTITION BY ticker, month_start ORDER BY trade_date) AS level
    FROM named_bars
), falls AS (
    SELECT ticker, month_start, max(greatest(a.level, 0) - b.level) AS max_drawdown
    FROM paths a JOIN paths b USING (ticker, month_start)
    WHERE a.trade_date <= b.trade_date
    GROUP BY ALL
)
SELECT ticker, month_start, CAST(count(*) AS INTEGER) AS bar_count,
       first(open ORDER BY trade_date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY trade_date) FILTER (close IS NOT NULL) AS close, try_cast(sum(volume) AS BIGINT) AS volume,
       CAST(sum(log_return) AS DECIMAL(18, 8)) AS month_return,
       CAST(max(max_drawdown) AS DECIMAL(18, 8)) AS max_drawdown
FROM paths JOIN falls USING (ticker, month_start)
GROUP BY ticker, month_start
