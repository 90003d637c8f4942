-- uses: dated_bars
WITH orphans (rule, key_text) AS (
    SELECT 'bar_ticker', symbol FROM price_bars WHERE symbol NOT IN (SELECT ticker FROM dim_ticker)
    UNION ALL
    SELECT 'bar_date', date_text FROM dated_bars WHERE year(trade_date) NOT BETWEEN 2025 AND 2030
    UNION ALL
    SELECT 'event_date', CAST(file_date AS VARCHAR) FROM news_events WHERE year(file_date) NOT BETWEEN 2025 AND 2030
)
SELECT rule, key_text, count(*) AS row_count FROM orphans GROUP BY ALL
