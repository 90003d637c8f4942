SELECT desk, file_date,
       count(*) AS event_count,
       count(*) FILTER (date_confidence = 'approximate') AS approximate_count,
       count(*) FILTER (severity > 1 AND date_confidence IS DISTINCT FROM 'approximate') AS significant_count,
       count(*) FILTER (regexp_matches(lower(concat(location, '|', event_summary)),
                                       'hormuz|strait|persian gulf|red sea')) AS keyword_count,
       keyword_count > 0 AS hormuz_flag
FROM news_events
GROUP BY desk, file_date
