-- uses: classified_replies, validate_events
SELECT desk, period_start, period_end,
       count(*) OVER period AS attempts,
       count(*) FILTER (status = 'ok') OVER period AS ok_count,
       status,
       (SELECT count(url_hash) FROM validate_events e WHERE e.reply_id = r.reply_id) AS event_count,
       (SELECT count(reject_reason) FROM validate_events e WHERE e.reply_id = r.reply_id) AS rejected_count,
       if(status = 'ok', greatest(period_end - period_start + 1, 0), 0) AS files_written,
       ok_count = 0 AS needs_rerun
FROM classified_replies r
WINDOW period AS (PARTITION BY desk, period_start, period_end)
QUALIFY (fetched_at, reply_id) = max((fetched_at, reply_id)) OVER period
