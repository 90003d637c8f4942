-- uses: trading_calendar
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_sk,
       full_date,
       CAST(year(full_date) AS SMALLINT) AS year,
       CAST(quarter(full_date) AS SMALLINT) AS quarter,
       CAST(month(full_date) AS SMALLINT) AS month,
       monthname(full_date) AS month_name,
       CAST(day(full_date) AS SMALLINT) AS day,
       CAST(dayofweek(full_date) AS SMALLINT) AS day_of_week,
       dayname(full_date) AS day_name,
       CAST(weekofyear(full_date) AS SMALLINT) AS week_of_year,
       isodow(full_date) > 5 AS is_weekend,
       is_us_holiday,
       is_us_trading_day,
       CAST(year(full_date) AS SMALLINT) AS fiscal_year
FROM trading_calendar
