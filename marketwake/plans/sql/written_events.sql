-- uses: event_writes
WITH elements AS (
    SELECT * EXCLUDE (events), CAST(generate_subscripts(events, 1) - 1 AS INTEGER) AS event_pos, unnest(events) AS event
    FROM event_writes
), rated AS (
    SELECT *, CASE WHEN json_type(event, '$.severity') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                   THEN CAST(json_extract(event, '$.severity') AS DOUBLE) END AS rating
    FROM elements
)
SELECT file_id, event_pos, desk, file_date,
       json_extract_string(event, '$.event_date') AS event_date,
       json_extract_string(event, '$.event_category') AS event_category,
       json_extract_string(event, '$.event_summary') AS event_summary,
       CASE WHEN rating = floor(rating) THEN try_cast(rating AS TINYINT) END AS severity,
       json_extract_string(event, '$.date_confidence') AS date_confidence,
       CASE WHEN json_type(event, '$.actors') = 'ARRAY' THEN json_extract_string(event, '$.actors[*]')
            WHEN json_type(event, '$.actors') <> 'NULL' THEN [json_extract_string(event, '$.actors')] END AS actors,
       json_extract_string(event, '$.location') AS location,
       json_extract_string(event, '$.description') AS description,
       json_extract_string(event, '$.source_hint') AS source_hint,
       json_extract_string(event, '$.url_hash') AS url_hash,
       json_extract_string(event, '$.ingest_period') AS ingest_period,
       written_at, overwritten_at
FROM rated
