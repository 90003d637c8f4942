SELECT * EXCLUDE (body), json_extract(body, '$.response.data[*]') AS records
FROM (SELECT DISTINCT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM oil_responses)
WHERE http_status = 200 AND json_type(body, '$.response.data') = 'ARRAY'
