SELECT md5(concat(event_date, '-', event_summary)) AS url_hash, count(*) AS report_count,
       first(event_id ORDER BY landed_at, event_id) AS first_event_id,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at, max(severity) AS max_severity
FROM news_events
GROUP BY ALL
