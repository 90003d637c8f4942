SELECT ticker_sk, ticker, company_name, subsector, is_benchmark, valid_from,
       count(*) OVER (PARTITION BY ticker) AS version_count,
       count(*) FILTER (valid_to IS NULL) OVER (PARTITION BY ticker) AS open_count
FROM dim_ticker
QUALIFY valid_to IS NULL
