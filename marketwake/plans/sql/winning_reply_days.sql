-- uses: classified_replies
SELECT desk, CAST(day AS DATE) AS file_date, reply_id, period_start
FROM (SELECT *, unnest(generate_series(period_start, period_end, INTERVAL 1 DAY)) AS day
      FROM classified_replies
      WHERE status = 'ok')
QUALIFY row_number() OVER (PARTITION BY desk, day ORDER BY fetched_at DESC, reply_id DESC) = 1
