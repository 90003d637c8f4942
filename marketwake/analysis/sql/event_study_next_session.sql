-- uses: severe_days, trading_calendar, named_bars
WITH sessions AS (
    SELECT full_date AS session_date, lead(full_date) OVER days AS second, lead(full_date, 2) OVER days AS third
    FROM trading_calendar
    WHERE is_us_trading_day
    WINDOW days AS (ORDER BY full_date)
)
SELECT event_date, b0.ticker, session_date, CAST(session_date - event_date AS INTEGER) AS days_rolled, max_severity,
       top_event_category, b0.log_return AS return_0d, b1.log_return AS return_1d, b2.log_return AS return_2d,
       CAST(return_0d + return_1d + return_2d AS DECIMAL(18, 8)) AS cumulative_return
FROM severe_days
ASOF JOIN sessions s ON event_date <= session_date
JOIN named_bars b0 ON b0.trade_date = session_date
LEFT JOIN named_bars b1 ON b1.ticker = b0.ticker AND b1.trade_date = s.second
LEFT JOIN named_bars b2 ON b2.ticker = b0.ticker AND b2.trade_date = s.third
WHERE event_date >= DATE '2025-01-01'
