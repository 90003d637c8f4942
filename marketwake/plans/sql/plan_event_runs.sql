-- uses: resolve_run_windows
WITH days AS (
    SELECT *, CAST(unnest(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS DATE) AS day
    FROM resolve_run_windows
    WHERE stage IN ('event_ingest', 'event_transform', 'event_load')
)
SELECT request_id, 'day' AS unit, day AS unit_start, day AS unit_end FROM days WHERE stage <> 'event_ingest'
UNION ALL
SELECT request_id, 'week', min(day), max(day) FROM days WHERE stage = 'event_ingest'
GROUP BY request_id, (day - first_date) // 7
UNION ALL
SELECT DISTINCT request_id, 'month', CAST(date_trunc('month', day) AS DATE), last_day(day)
FROM days WHERE stage = 'event_transform'
