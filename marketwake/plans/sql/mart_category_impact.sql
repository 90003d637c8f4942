-- uses: named_bars, build_conflict_daily, crude_prices
-- A mean is a double. Passing it through a finer decimal first restores exact ties before they are rounded.
WITH oil AS (
    SELECT price_date, max(price) FILTER (oil_type = 'Brent') AS brent, max(price) FILTER (oil_type = 'WTI') AS wti
    FROM crude_prices
    GROUP BY ALL
)
SELECT top_event_category, ticker, company_name,
       count(*) AS event_days,
       avg(max_severity)::DECIMAL(28, 10)::DECIMAL(5, 2) AS avg_severity,
       (100 * avg(log_return))::DECIMAL(28, 10)::DECIMAL(18, 4) AS avg_stock_return_pct,
       (100 * min(log_return))::DECIMAL(18, 4) AS min_stock_return_pct,
       (100 * max(log_return))::DECIMAL(18, 4) AS max_stock_return_pct,
       (100 * stddev_samp(log_return))::DECIMAL(18, 4) AS stddev_stock_return_pct,
       avg(brent)::DECIMAL(28, 10)::DECIMAL(18, 2) AS avg_brent_price,
       avg(wti)::DECIMAL(28, 10)::DECIMAL(18, 2) AS avg_wti_price,
       count(*) FILTER (hormuz_flag) AS hormuz_event_days
FROM build_conflict_daily
JOIN named_bars ON trade_date = event_date
LEFT JOIN oil ON price_date = event_date
WHERE top_event_category <> ''
GROUP BY ALL
