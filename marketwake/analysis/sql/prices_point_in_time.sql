-- uses: refresh_silver_prices
SELECT symbol, trade_date, close, ticker_sk, company_name, subsector,
       CAST(count(ticker_sk) OVER (PARTITION BY symbol, trade_date) AS INTEGER) AS match_count
FROM refresh_silver_prices
LEFT JOIN dim_ticker
  ON ticker = symbol AND epoch_us(valid_from) <= epoch_us(trade_date)
 AND (valid_to IS NULL OR epoch_us(valid_to) > epoch_us(trade_date))
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY valid_from DESC, ticker_sk DESC) = 1
