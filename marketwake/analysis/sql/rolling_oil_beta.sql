-- uses: daily_return_panel
SELECT ticker, trade_date,
       CASE WHEN count(DISTINCT brent_return) OVER recent > 1 THEN regr_slope(log_return, brent_return) OVER recent END
           AS oil_beta,
       CASE WHEN oil_beta IS NOT NULL AND count(DISTINCT log_return) OVER recent > 1
            THEN corr(log_return, brent_return) OVER recent END AS correlation,
       stddev_samp(log_return) OVER recent * sqrt(252) AS volatility
FROM daily_return_panel
WHERE log_return IS NOT NULL AND brent_return IS NOT NULL
WINDOW recent AS (PARTITION BY ticker ORDER BY trade_date ROWS 59 PRECEDING)
QUALIFY count(*) OVER recent = 60
