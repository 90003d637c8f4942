WITH documents AS (
    SELECT 'prices' AS feed, file_id,
           json_extract(CASE WHEN json_valid(body) THEN body END, ['$.rows', '$.meta.row_count']) AS parts
    FROM price_files
    UNION ALL
    SELECT 'events', file_id, json_extract(CASE WHEN json_valid(body) THEN body END, ['$.events', '$.event_count'])
    FROM event_files
), counts AS (
    SELECT feed, file_id,
           CASE WHEN json_type(parts[1]) = 'ARRAY' THEN CAST(json_array_length(parts[1]) AS BIGINT) END AS actual_count,
           CASE WHEN actual_count IS NOT NULL AND json_type(parts[2]) IN ('BIGINT', 'UBIGINT')
                THEN try_cast(parts[2] AS BIGINT) END AS declared_count
    FROM documents
)
SELECT feed, file_id,
       CASE WHEN actual_count IS NULL THEN 'corrupt'
            WHEN declared_count IS DISTINCT FROM actual_count THEN 'miscounted'
            WHEN actual_count = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       declared_count, actual_count
FROM counts
