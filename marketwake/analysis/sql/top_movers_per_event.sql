-- uses: named_bars, severe_days
SELECT event_date, if(log_return > 0, 'gainer', 'loser') AS side,
       CAST(row_number() OVER (PARTITION BY event_date, side ORDER BY abs(log_return) DESC, ticker) AS INTEGER)
           AS place,
       ticker, subsector, log_return
FROM named_bars JOIN severe_days ON event_date = trade_date
WHERE NOT is_benchmark AND log_return <> 0
QUALIFY place <= 10
