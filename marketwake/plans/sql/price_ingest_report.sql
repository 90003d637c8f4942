-- uses: snapshot_bars
WITH wanted AS (
    SELECT request_id, run_date AS ingest_date,
           unnest(list_distinct(if(len(tickers) > 0, tickers, (SELECT list(ticker) FROM dim_ticker)))) AS symbol
    FROM run_requests
    WHERE stage = 'price_ingest'
), landed AS (
    SELECT request_id, symbol, count(row_pos) AS row_count
    FROM wanted LEFT JOIN snapshot_bars USING (symbol, ingest_date)
    GROUP BY ALL
)
SELECT request_id, symbol, if(row_count > 0, 'ok', 'empty_response') AS status, row_count,
       count(*) FILTER (row_count > 0) OVER (PARTITION BY request_id) AS written_count,
       count(*) FILTER (row_count = 0) OVER (PARTITION BY request_id) AS failed_count
FROM landed
