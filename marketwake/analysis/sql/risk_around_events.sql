-- uses: named_bars, severe_days
WITH sides AS (
    SELECT trade_date AS event_date, ticker,
           stddev_samp(log_return) OVER earlier AS volatility_before,
           stddev_samp(log_return) OVER later AS volatility_after,
           avg(volume) FILTER (volume >= 0) OVER earlier AS volume_before,
           avg(volume) FILTER (volume >= 0) OVER later AS volume_after
    FROM named_bars
    WINDOW earlier AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
    QUALIFY count(*) OVER earlier + count(*) OVER later = 20
)
SELECT *, volume_after / nullif(volume_before, 0) AS volume_ratio
FROM sides SEMI JOIN severe_days USING (event_date)
