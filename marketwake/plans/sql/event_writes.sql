SELECT * EXCLUDE (body),
       CASE WHEN json_type(body, '$.events') = 'ARRAY' THEN json_extract(body, '$.events[*]') END AS events,
       lead(written_at) OVER (PARTITION BY desk, file_date ORDER BY written_at, file_id) AS overwritten_at
FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM event_files)
