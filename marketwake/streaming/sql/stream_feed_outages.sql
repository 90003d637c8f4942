WITH pauses AS (
    SELECT *, ingest_date - lag(ingest_date, 1, ingest_date) OVER (PARTITION BY symbol ORDER BY ingest_date) AS pause
    FROM (SELECT DISTINCT symbol, ingest_date FROM price_bars)
)
SELECT symbol, CAST(count(*) AS INTEGER) AS run_days, max(ingest_date) AS last_ingest_date,
       CAST(max(pause) AS INTEGER) AS longest_pause, CAST(count(*) FILTER (pause > 7) AS INTEGER) AS outage_count,
       DATE '2026-07-06' - max(ingest_date) > 7 AS is_stale
FROM pauses
GROUP BY symbol
