-- uses: severe_days, named_bars, market_returns
WITH fits AS (
    SELECT trade_date AS event_date, ticker, log_return, market_return,
           CAST(count(*) OVER estimation AS INTEGER) AS estimation_days,
           count(DISTINCT market_return) OVER estimation AS market_values,
           regr_intercept(log_return, market_return) OVER estimation AS alpha,
           regr_slope(log_return, market_return) OVER estimation AS beta,
           list([log_return, market_return]) OVER around AS nearby
    FROM named_bars JOIN market_returns USING (trade_date)
    WHERE NOT is_benchmark AND log_return IS NOT NULL AND market_return IS NOT NULL
    WINDOW estimation AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 130 PRECEDING AND 11 PRECEDING),
           around AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
)
SELECT event_date, ticker, estimation_days, alpha, beta,
       log_return - alpha - beta * market_return AS abnormal_return,
       CASE WHEN len(nearby) = 5 THEN list_sum([x[1] - alpha - beta * x[2] FOR x IN nearby]) END
           AS cumulative_abnormal_return
FROM fits SEMI JOIN severe_days USING (event_date)
WHERE estimation_days >= 60 AND market_values > 1
