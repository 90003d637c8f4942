-- uses: significant_events
WITH pauses AS (
    SELECT *, lower(trim(location, ' ')) AS place,
           file_date - lag(file_date) OVER (PARTITION BY place ORDER BY file_date) AS pause
    FROM significant_events
    WHERE place <> ''
)
SELECT place, min(file_date) AS first_date, max(file_date) AS last_date, count(*) AS event_count,
       max(severity) AS max_severity
FROM (SELECT *, count(*) FILTER (pause > 3) OVER (PARTITION BY place ORDER BY file_date) AS episode FROM pauses)
GROUP BY place, episode
