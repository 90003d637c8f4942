WITH bodies AS (
    SELECT DISTINCT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM event_replies
), texts AS (
    SELECT *, json_extract(body, '$.candidates[0].content.parts[0].text') AS node,
           regexp_replace(json_extract_string(node, '$'), '^\s+|\s+$', '', 'g') AS stripped,
           if(starts_with(stripped, '```'), regexp_replace(split_part(stripped, '```', 2), '^json', ''), stripped)
               AS unfenced,
           translate(replace(replace(unfenced, '“', '\"'), '”', '\"'), '‘’', '''''') AS cleaned,
           CASE WHEN json_valid(cleaned) THEN cleaned END AS answer
    FROM bodies
)
SELECT reply_id, desk, period_start, period_end, fetched_at,
       CASE WHEN http_status IS NULL THEN 'error'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN body IS NULL THEN 'empty_response'
            WHEN json_type(node) IS DISTINCT FROM 'VARCHAR' THEN 'error'
            WHEN answer IS NULL THEN 'empty_response'
            WHEN json_type(answer) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(answer, '$[*]')) THEN 'ok'
            ELSE 'error' END AS status,
       if(status = 'ok', json_extract(answer, '$[*]'), []) AS events
FROM texts
