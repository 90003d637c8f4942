-- uses: build_gold_prices, trading_calendar
SELECT trade_date, count(*) AS row_count, max(ingest_date) AS last_ingest_date,
       CASE is_us_trading_day WHEN true THEN 'trading_day' WHEN false THEN 'closed_day' ELSE 'outside_calendar' END
           AS day_kind
FROM refresh_silver_prices
JOIN ticker_keys USING (symbol)
SEMI JOIN build_gold_prices USING (ticker_sk, trade_date)
LEFT JOIN trading_calendar ON full_date = trade_date
GROUP BY ALL
