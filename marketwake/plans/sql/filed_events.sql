-- uses: winning_reply_days, validate_events
SELECT e.reply_id, event_pos, desk, file_date, event_category, event_summary, severity, url_hash
FROM winning_reply_days d
JOIN validate_events e
  ON e.reply_id = d.reply_id AND coalesce(event_date, CAST(period_start AS VARCHAR)) = CAST(file_date AS VARCHAR)
WHERE reject_reason IS NULL
