-- uses: resolve_run_windows, build_gold_prices
WITH stock AS (
    SELECT trade_date AS target, count(*) AS gold_rows FROM build_gold_prices GROUP BY ALL
), requests AS (
    SELECT request_id, mode,
           CASE mode WHEN 'backfill' THEN (SELECT list(target) FROM stock)
                     WHEN 'explicit-list' THEN list_distinct(trade_dates)
                     ELSE [first_date] END AS targets
    FROM resolve_run_windows JOIN run_requests USING (request_id, stage)
    WHERE stage = 'price_load'
)
SELECT request_id, mode,
       count(target) AS partitions_attempted,
       count(gold_rows) AS partitions_loaded,
       count(target) - count(gold_rows) AS partitions_missing,
       CAST(coalesce(sum(gold_rows), 0) AS BIGINT) AS rows_loaded,
       coalesce(list(target ORDER BY target) FILTER (target IS NOT NULL AND gold_rows IS NULL), [])[:10]
           AS missing_examples
FROM requests
LEFT JOIN (SELECT request_id, unnest(targets) AS target FROM requests) USING (request_id)
LEFT JOIN stock USING (target)
GROUP BY ALL
