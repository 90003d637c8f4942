SELECT coalesce(sector, 'unknown') AS sector, coalesce(subsector, 'unknown') AS subsector,
       count(*) AS row_count,
       count(*) FILTER (valid_to IS NULL) AS current_count,
       count(*) FILTER (is_benchmark) AS benchmark_count,
       count(DISTINCT ticker) AS ticker_count,
       min(ticker_sk) AS min_ticker_sk,
       max(ticker_sk) AS max_ticker_sk
FROM dim_ticker
GROUP BY 1, 2
