-- uses: refresh_silver_prices, trading_calendar
WITH sessions AS (
    SELECT full_date AS trade_date, row_number() OVER (ORDER BY full_date) AS session
    FROM trading_calendar
    WHERE is_us_trading_day
), spans AS (
    SELECT symbol, unnest(range(min(session), max(session))) AS session
    FROM refresh_silver_prices JOIN sessions USING (trade_date)
    GROUP BY symbol
), missing AS (
    SELECT symbol, trade_date, session - row_number() OVER (PARTITION BY symbol ORDER BY session) AS run
    FROM spans JOIN sessions USING (session) ANTI JOIN refresh_silver_prices USING (symbol, trade_date)
)
SELECT symbol, min(trade_date) AS gap_start, max(trade_date) AS gap_end, CAST(count(*) AS INTEGER) AS missing_days
FROM missing
GROUP BY symbol, run
