-- uses: actor_mentions, significant_events, brent_moves
WITH days AS (
    SELECT actor, file_date AS trade_date, count(*) AS events, max(severity) AS severity
    FROM actor_mentions JOIN significant_events USING (event_id)
    GROUP BY ALL
)
SELECT actor, CAST(sum(events) AS BIGINT) AS event_count, count(*) AS event_days, max(severity) AS max_severity,
       count(move) AS priced_days, 100 * avg(move) AS mean_move_pct
FROM days LEFT JOIN brent_moves USING (trade_date)
GROUP BY actor
