-- uses: keyed_file_bars
SELECT * EXCLUDE (file_id, is_first)
         REPLACE (first(log_return) OVER (PARTITION BY price_sk ORDER BY is_first, ingest_date DESC, file_id DESC)
                  AS log_return)
FROM keyed_file_bars
WHERE year(trade_date) BETWEEN 2025 AND 2030
QUALIFY row_number() OVER (PARTITION BY price_sk ORDER BY ingest_date DESC, file_id DESC) = 1
