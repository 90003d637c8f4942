-- One row for each of `days`, over `counted`: significant events with a tie-breaking `position`.
SELECT days.event_date,
       count(severity) AS event_count,
       coalesce(max(severity), 0) AS max_severity,
       CAST(coalesce(round_even(100 * sum(severity) / count(severity), 0), 0) / 100 AS DECIMAL(5, 2)) AS avg_severity,
       count(severity) > 0 AS has_conflict,
       coalesce(first(event_summary ORDER BY severity DESC, position), '') AS top_event_summary,
       coalesce(first(event_category ORDER BY severity DESC, position), '') AS top_event_category,
       CAST(list_position(['military_conflict', 'sanctions', 'security_incidents', 'nuclear_diplomacy',
                           'diplomatic_shifts'], top_event_category) AS TINYINT) AS category_sk,
       max(severity) AS severity_sk,
       count(*) FILTER (event_category = 'sanctions') AS sanctions_count,
       count(*) FILTER (event_category = 'military_conflict') AS military_count,
       count(*) FILTER (event_category = 'security_incidents') AS security_count,
       count(*) FILTER (event_category = 'nuclear_diplomacy') AS nuclear_count,
       count(*) FILTER (event_category = 'diplomatic_shifts') AS diplomatic_count,
       max(if(event_category = 'sanctions', severity, 0)) AS sanctions_max_sev,
       max(if(event_category = 'military_conflict', severity, 0)) AS military_max_sev,
       max(if(event_category = 'security_incidents', severity, 0)) AS security_max_sev,
       max(if(event_category = 'nuclear_diplomacy', severity, 0)) AS nuclear_max_sev,
       max(if(event_category = 'diplomatic_shifts', severity, 0)) AS diplomatic_max_sev,
       bool_or(regexp_matches(lower(concat(location, '|', event_summary)), 'hormuz|strait|persian gulf|red sea'))
           AS hormuz_flag,
       CAST(0 AS BIGINT) AS approximate_count
FROM days LEFT JOIN counted ON counted.file_date = days.event_date
GROUP BY days.event_date
