-- uses: written_events
WITH last_runs AS (
    SELECT CAST(day AS DATE) AS file_date, max(run_time) AS refreshed_at
    FROM (VALUES (TIMESTAMPTZ '2026-06-15 08:00:00+00', DATE '2025-01-01', DATE '2026-06-14'),
                 (TIMESTAMPTZ '2026-06-22 08:00:00+00', DATE '2026-06-08', DATE '2026-06-21'),
                 (TIMESTAMPTZ '2026-06-29 08:00:00+00', DATE '2026-06-15', DATE '2026-06-28'),
                 (TIMESTAMPTZ '2026-07-06 08:00:00+00', DATE '2026-06-22', DATE '2026-07-05'))
         AS runs (run_time, first_day, last_day),
         unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS covered (day)
    GROUP BY ALL
), counted AS (
    SELECT *, (file_id, event_pos) AS position
    FROM written_events JOIN last_runs USING (file_date)
    WHERE written_at < refreshed_at AND (overwritten_at IS NULL OR overwritten_at >= refreshed_at)
      AND severity > 1 AND date_confidence IS DISTINCT FROM 'approximate'
), days AS (
    SELECT file_date AS event_date FROM last_runs
), measures AS (
-- include: conflict_measures
)
SELECT measures.*, refreshed_at FROM measures JOIN last_runs ON file_date = event_date
