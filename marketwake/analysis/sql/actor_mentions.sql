SELECT DISTINCT event_id, lower(trim(name, ' ')) AS actor
FROM news_events, unnest(actors) AS named (name)
WHERE actor <> ''
