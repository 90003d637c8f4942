-- uses: named_bars, severe_days
WITH paths AS (
    SELECT event_date, fall.ticker, fall.log_return AS event_return, later.trade_date,
           sum(later.log_return) OVER (PARTITION BY event_date, fall.ticker ORDER BY later.trade_date) AS total
    FROM severe_days
    JOIN named_bars fall ON fall.trade_date = event_date AND fall.log_return < 0
    JOIN named_bars later ON later.ticker = fall.ticker AND later.trade_date >= fall.trade_date
    WHERE later.log_return IS NOT NULL
), marked AS (
    SELECT *, min(trade_date) FILTER (total >= 0) OVER (PARTITION BY event_date, ticker) AS recovery_date FROM paths
)
SELECT event_date, ticker, event_return, recovery_date,
       CAST(nullif(count(recovery_date), 0) AS INTEGER) AS bars_to_recover,
       CAST(min(total) AS DECIMAL(18, 8)) AS trough_return
FROM marked
WHERE recovery_date IS NULL OR trade_date < recovery_date
GROUP BY ALL
