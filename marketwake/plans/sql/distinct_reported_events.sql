-- uses: scan_event_files, filed_events, classified_replies
WITH reports AS (
    SELECT 1 AS feed, event_id AS id, 0 AS event_pos, desk, event_date, event_summary, event_category, severity,
           date_confidence, location
    FROM news_events
    UNION ALL
    SELECT 2, file_id, event_pos, desk, event_date, event_summary, event_category, severity, date_confidence, location
    FROM scan_event_files
    UNION ALL
    SELECT 3, reply_id, event_pos, f.desk, events[event_pos + 1] ->> 'event_date', event_summary, event_category,
           severity, events[event_pos + 1] ->> 'date_confidence', events[event_pos + 1] ->> 'location'
    FROM filed_events f JOIN classified_replies USING (reply_id)
), dated AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(event_date, '\d{4}-\d\d-\d\d|\d{8}')
             THEN CAST(try_strptime(replace(event_date, '-', ''), '%Y%m%d') AS DATE) END AS event_date,
        coalesce(severity, CAST(0 AS TINYINT)) AS severity)
    FROM reports
)
SELECT CAST(strftime(event_date, '%Y%m%d') AS INTEGER) AS date_sk, event_date, event_summary,
       coalesce(event_category, '') AS event_category,
       CAST(list_position(
           ['military_conflict', 'sanctions', 'security_incidents', 'nuclear_diplomacy', 'diplomatic_shifts'],
           event_category) AS TINYINT) AS category_sk,
       severity, coalesce(date_confidence, '') AS date_confidence, coalesce(location, '') AS location,
       count(*) OVER event AS report_count, count(DISTINCT desk) OVER event AS desk_count
FROM dated
WHERE event_summary <> '' AND event_date BETWEEN DATE '2025-01-01' AND DATE '2030-12-31'
WINDOW event AS (PARTITION BY event_date, event_summary)
QUALIFY row_number() OVER (event ORDER BY severity DESC, feed, id, event_pos) = 1
