-- uses: scan_event_files, transform_silver_events, event_writes
WITH months AS (
    SELECT strftime(unnest(generate_series(DATE '2025-01-01', DATE '2026-07-01', INTERVAL 1 MONTH)), '%Y-%m') AS month
), bronze AS (
    SELECT strftime(file_date, '%Y-%m') AS month,
           s.event_date IS NOT NULL AS in_silver,
           b.severity > 1 AND b.date_confidence IS DISTINCT FROM 'approximate' AS in_gold
    FROM scan_event_files b LEFT JOIN transform_silver_events s USING (desk, file_date, event_pos)
)
SELECT month,
       count(in_silver) AS bronze_count,
       count(*) FILTER (in_silver) AS silver_count,
       bronze_count - silver_count AS dropped,
       count(*) FILTER (in_gold) AS gold_count,
       count(*) FILTER (in_gold AND NOT in_silver) AS gold_only_count,
       (SELECT count(*) FROM event_writes
        WHERE strftime(file_date, '%Y-%m') = month AND overwritten_at IS NULL AND events IS NULL) AS unreadable_files
FROM months LEFT JOIN bronze USING (month)
GROUP BY month
