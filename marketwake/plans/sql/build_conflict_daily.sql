-- uses: significant_events
WITH counted AS (
    SELECT *, event_id AS position FROM significant_events
), days AS (
    SELECT CAST(unnest(generate_series(DATE '2024-12-16', DATE '2026-07-05', INTERVAL 1 DAY)) AS DATE) AS event_date
)
-- include: conflict_measures
