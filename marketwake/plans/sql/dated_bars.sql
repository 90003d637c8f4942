SELECT *,
       left(coalesce(bar_date, bar_datetime), 10) AS date_text,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') THEN try_cast(date_text AS DATE) END AS trade_date
FROM price_bars
