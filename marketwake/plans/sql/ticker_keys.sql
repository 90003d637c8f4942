SELECT ticker AS symbol, min(ticker_sk) AS ticker_sk
FROM dim_ticker
GROUP BY ticker
