-- uses: winning_reply_days, filed_events
SELECT desk, file_date, count(event_pos) AS event_count,
       coalesce(list(url_hash ORDER BY event_pos) FILTER (event_pos IS NOT NULL), []) AS url_hashes,
       coalesce(list(severity ORDER BY event_pos) FILTER (event_pos IS NOT NULL), []) AS severities
FROM winning_reply_days LEFT JOIN filed_events USING (desk, file_date)
GROUP BY ALL
