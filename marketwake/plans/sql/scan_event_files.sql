-- uses: written_events
SELECT * EXCLUDE (written_at, overwritten_at) FROM written_events WHERE overwritten_at IS NULL
