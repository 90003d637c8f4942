-- uses: named_bars, crude_prices, build_conflict_daily
WITH grid AS (
    SELECT subsector,
           CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-07-06', INTERVAL 1 DAY)) AS DATE) AS trade_date
    FROM (SELECT DISTINCT subsector FROM named_bars)
), days AS (
    SELECT subsector, trade_date AS full_date, count(log_return) AS ticker_count, coalesce(avg(log_return), 0) AS mean
    FROM grid LEFT JOIN named_bars USING (subsector, trade_date)
    GROUP BY ALL
)
SELECT subsector, full_date, ticker_count,
       100 * exp(sum(mean) OVER (PARTITION BY subsector ORDER BY full_date)) AS index_level,
       b.price AS brent_price, w.price AS wti_price, CAST(b.price - w.price AS DECIMAL(19, 6)) AS spread,
       coalesce(max_severity, 0) AS max_severity
FROM days
ASOF LEFT JOIN (FROM crude_prices WHERE oil_type = 'Brent' AND price IS NOT NULL) b ON full_date >= b.price_date
ASOF LEFT JOIN (FROM crude_prices WHERE oil_type = 'WTI' AND price IS NOT NULL) w ON full_date >= w.price_date
LEFT JOIN build_conflict_daily ON event_date = full_date
