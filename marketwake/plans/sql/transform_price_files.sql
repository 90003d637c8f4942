-- uses: keyed_file_bars
SELECT * EXCLUDE (ingest_date, file_id, is_first)
FROM keyed_file_bars
WHERE file_id IN (SELECT last(file_id ORDER BY ingest_date, file_id) FROM price_files GROUP BY symbol)
