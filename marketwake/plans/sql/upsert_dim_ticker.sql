WITH lines AS (
    SELECT * EXCLUDE (line_id) REPLACE (coalesce(is_benchmark, false) AS is_benchmark)
    FROM ticker_listings
    WHERE ticker_sk IS NOT NULL AND ticker IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY ticker_sk)
)
SELECT * FROM dim_ticker ANTI JOIN lines USING (ticker_sk)
UNION ALL
SELECT * FROM lines ANTI JOIN dim_ticker USING (ticker_sk)
UNION ALL
SELECT l.* REPLACE (d.valid_from AS valid_from, d.valid_to AS valid_to)
FROM lines l JOIN dim_ticker d USING (ticker_sk)
