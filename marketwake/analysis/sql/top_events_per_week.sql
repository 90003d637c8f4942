WITH distinct_events AS (
    SELECT *, CAST(date_trunc('week', file_date) AS DATE) AS week_start
    FROM news_events
    WHERE severity IN (4, 5) OR (severity IN (1, 2, 3) AND date_confidence = 'exact')
    QUALIFY row_number() OVER (PARTITION BY week_start, coalesce(event_date, ''), coalesce(event_summary, '')
                               ORDER BY severity DESC, file_date, event_id) = 1
)
SELECT week_start,
       CAST(row_number() OVER (PARTITION BY week_start ORDER BY severity DESC, file_date, event_id) AS INTEGER)
           AS place,
       event_id, file_date, severity, event_category, event_summary
FROM distinct_events
QUALIFY place <= 15
