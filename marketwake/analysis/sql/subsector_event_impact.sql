-- uses: named_bars, build_conflict_daily
WITH pairs AS (
    SELECT if(has_conflict, top_event_category, 'quiet') AS category, ticker, trade_date, log_return,
           unnest(['subsector', 'sector', 'total']) AS level,
           unnest([sector, sector, '']) AS sector,
           unnest([subsector, '', '']) AS subsector
    FROM named_bars JOIN build_conflict_daily ON event_date = trade_date
    WHERE log_return IS NOT NULL
)
SELECT category, level, sector, subsector,
       count(*) AS observations, count(DISTINCT ticker) AS tickers, count(DISTINCT trade_date) AS event_days,
       100 * avg(log_return) AS mean_return_pct, 100 * stddev_samp(log_return) AS stddev_return_pct,
       count(*) FILTER (log_return > 0) / count(*) AS up_share
FROM pairs
GROUP BY ALL
