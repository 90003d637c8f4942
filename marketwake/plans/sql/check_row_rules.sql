-- uses: dated_bars
WITH kept (rule, checked, valid) AS (
    SELECT 'bar_date', count(*), count(trade_date) FROM dated_bars
    UNION ALL
    SELECT 'bar_price_size', count(*),
           count(*) FILTER ([x FOR x IN [open, high, low, close, adj_close] IF abs(x) >= 1e12 AND NOT isnan(x)] = [])
    FROM price_bars
    UNION ALL
    SELECT 'event_severity', count(*), count(*) FILTER (severity BETWEEN 1 AND 5) FROM news_events
    UNION ALL
    SELECT 'event_category', count(*), count(*) FILTER (event_category IN
           ('military_conflict', 'sanctions', 'security_incidents', 'nuclear_diplomacy', 'diplomatic_shifts'))
    FROM news_events
    UNION ALL
    SELECT 'event_date', count(*), count(try_strptime(replace(event_date, '-', ''), '%Y%m%d'))
                                   FILTER (regexp_full_match(event_date, '\d{4}-\d\d-\d\d|\d{8}'))
    FROM news_events
    UNION ALL SELECT 'listing_ticker_sk', count(*), count(ticker_sk) FROM ticker_listings
    UNION ALL SELECT 'listing_ticker', count(*), count(ticker) FROM ticker_listings
    UNION ALL SELECT 'listing_valid_from', count(*), count(valid_from) FROM ticker_listings
)
SELECT rule, checked, checked - valid AS violations, checked = valid AS passed FROM kept
