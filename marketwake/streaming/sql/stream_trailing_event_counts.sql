WITH windows AS (
    SELECT *, file_date - CAST(unnest(range(14)) AS INTEGER) AS window_start,
           severity > 1 AND date_confidence IS DISTINCT FROM 'approximate' AS significant
    FROM news_events
)
SELECT window_start, desk, coalesce(event_category, '') AS category, window_start + 13 AS window_end,
       count(*) AS event_count, count(*) FILTER (significant) AS significant_count,
       max(if(significant, severity, 0)) AS max_severity
FROM windows
WHERE dayname(window_start) = 'Monday'
GROUP BY ALL
