SELECT * FROM news_events WHERE severity > 1 AND date_confidence IS DISTINCT FROM 'approximate'
