-- uses: named_bars, severe_days
WITH episodes AS (
    SELECT min(event_date) AS episode_start, max(event_date) AS episode_end, max(max_severity) AS peak_severity,
           CAST(sum(event_count) AS BIGINT) AS event_count
    FROM (SELECT *, event_date - CAST(row_number() OVER (ORDER BY event_date) AS INTEGER) AS run FROM severe_days)
    GROUP BY run
)
SELECT episode_start, ticker, episode_end, peak_severity, event_count, count(*) AS bar_count,
       CAST(sum(log_return) AS DECIMAL(18, 8)) AS episode_return, min(log_return) AS worst_return
FROM episodes JOIN named_bars ON trade_date BETWEEN episode_start AND episode_end
GROUP BY ALL
