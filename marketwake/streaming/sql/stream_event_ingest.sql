-- uses: filed_events
SELECT * FROM filed_events
