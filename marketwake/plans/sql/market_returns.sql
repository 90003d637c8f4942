-- uses: named_bars
SELECT trade_date, log_return AS market_return FROM named_bars WHERE ticker = 'ZMKT'
