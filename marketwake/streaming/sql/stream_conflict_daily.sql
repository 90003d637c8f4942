-- uses: significant_events
WITH counted AS (SELECT *, event_id AS position FROM significant_events),
     days AS (SELECT DISTINCT file_date AS event_date FROM counted)
-- include: conflict_measures
