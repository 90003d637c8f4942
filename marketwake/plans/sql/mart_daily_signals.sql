-- uses: named_bars, build_dim_date, build_conflict_daily, crude_prices
SELECT trade_date, d.year, d.month, day_name, is_weekend, is_us_trading_day, ticker, company_name,
       open AS stock_open, close AS stock_close, adj_close AS stock_adj_close, volume AS stock_volume,
       log_return AS stock_log_return,
       coalesce(event_count, 0) AS event_count,
       coalesce(max_severity, 0) AS max_severity,
       CAST(coalesce(avg_severity, 0) AS DECIMAL(5, 2)) AS avg_severity,
       coalesce(has_conflict, false) AS has_conflict,
       top_event_summary, top_event_category,
       coalesce(COLUMNS('^(sanctions|military|security|nuclear|diplomatic)_.*'), 0) AS '\0',
       coalesce(hormuz_flag, false) AS hormuz_flag,
       brent.price AS brent_price, wti.price AS wti_price
FROM named_bars
JOIN build_dim_date d USING (date_sk)
LEFT JOIN build_conflict_daily ON event_date = trade_date
LEFT JOIN crude_prices brent ON brent.price_date = trade_date AND brent.oil_type = 'Brent'
LEFT JOIN crude_prices wti ON wti.price_date = trade_date AND wti.oil_type = 'WTI'
WHERE trade_date <= DATE '2026-07-06'
