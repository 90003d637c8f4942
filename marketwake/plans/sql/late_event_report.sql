WITH events AS (
    SELECT *, to_timestamp(epoch(date_trunc('week', file_date + 14) + INTERVAL 8 HOUR)) AS deadline,
           landed_at >= deadline AS late,
           severity > 1 AND date_confidence IS DISTINCT FROM 'approximate' AS significant
    FROM news_events
)
SELECT file_date, deadline, count(*) AS event_count, count(*) FILTER (late) AS late_count,
       count(*) FILTER (late AND significant) AS late_significant_count,
       max(if(significant AND NOT late, severity, 0)) AS severity_on_time,
       max(if(significant, severity, 0)) AS severity_final
FROM events
GROUP BY ALL
HAVING bool_or(late)
