-- uses: dated_bars
WITH keys (rule, key_text) AS (
    SELECT 'bar_day', fetch_id || '|' || date_text FROM dated_bars
    UNION ALL SELECT 'listing_key', CAST(ticker_sk AS VARCHAR) FROM ticker_listings
    UNION ALL SELECT 'listing_version', ticker || '|' || epoch_us(valid_from) FROM ticker_listings
    UNION ALL SELECT 'current_ticker', ticker FROM dim_ticker WHERE valid_to IS NULL
)
SELECT rule, key_text, count(*) AS row_count FROM keys WHERE key_text IS NOT NULL GROUP BY ALL HAVING count(*) > 1
