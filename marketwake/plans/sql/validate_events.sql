-- uses: classified_replies
WITH elements AS (
    SELECT * EXCLUDE (events), CAST(generate_subscripts(events, 1) - 1 AS INTEGER) AS event_pos, unnest(events) AS event
    FROM classified_replies
), rated AS (
    SELECT *, CASE WHEN json_type(event, '$.severity') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                   THEN CAST(json_extract(event, '$.severity') AS DOUBLE) ELSE 0 END AS rating
    FROM elements
)
SELECT reply_id, event_pos,
       json_extract_string(event, '$.event_date') AS event_date,
       json_extract_string(event, '$.event_category') AS event_category,
       json_extract_string(event, '$.event_summary') AS event_summary,
       CASE WHEN coalesce(event_category, '') NOT IN
                 ('military_conflict', 'sanctions', 'security_incidents', 'nuclear_diplomacy', 'diplomatic_shifts')
            THEN 'category'
            WHEN rating NOT IN (1, 2, 3, 4, 5) THEN 'severity' END AS reject_reason,
       CASE WHEN reject_reason IS NULL THEN CAST(rating AS TINYINT) END AS severity,
       CASE WHEN reject_reason IS NULL THEN md5(concat(event_date, '-', event_summary)) END AS url_hash,
       CASE WHEN reject_reason IS NULL THEN concat(period_start, '/', period_end) END AS ingest_period
FROM rated
