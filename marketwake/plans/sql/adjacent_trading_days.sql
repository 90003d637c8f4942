-- uses: trading_calendar
WITH sessions AS (SELECT full_date AS day FROM trading_calendar WHERE is_us_trading_day)
SELECT full_date,
       (SELECT max(day) FROM sessions WHERE day < full_date) AS previous_trading_day,
       (SELECT min(day) FROM sessions WHERE day > full_date) AS next_trading_day,
       (SELECT CAST(count(*) AS INTEGER) FROM sessions WHERE day <= full_date) AS session_number
FROM trading_calendar
