-- uses: dated_bars
SELECT DISTINCT *
FROM dated_bars
QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY symbol, ingest_date)
