-- uses: scan_event_files
WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(event_date, '\d{4}-\d\d-\d\d|\d{8}')
                   THEN CAST(try_strptime(replace(event_date, '-', ''), '%Y%m%d') AS DATE) END AS own_date
    FROM scan_event_files
)
SELECT desk, file_date, event_pos, CAST(year(file_date) AS INTEGER) AS year, strftime(file_date, '%m') AS month,
       own_date AS event_date,
       coalesce(event_category, '') AS event_category,
       coalesce(event_summary, '') AS event_summary,
       coalesce(severity, 0) AS severity,
       coalesce(date_confidence, '') AS date_confidence,
       coalesce(array_to_string(actors, ', '), '') AS actors,
       coalesce(location, '') AS location,
       coalesce(description, '') AS description,
       coalesce(source_hint, '') AS source_hint,
       coalesce(url_hash, '') AS url_hash,
       coalesce(ingest_period, '') AS ingest_period
FROM dated
WHERE own_date IS NOT NULL AND file_date BETWEEN DATE '2025-01-01' AND DATE '2026-07-31'
