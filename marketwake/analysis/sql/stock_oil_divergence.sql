-- uses: daily_return_panel
SELECT ticker, CAST(date_trunc('month', trade_date) AS DATE) AS month_start,
       CAST(count(*) AS INTEGER) AS paired_days,
       CAST(count(*) FILTER (least(log_return, brent_return) < 0 AND greatest(log_return, brent_return) > 0) AS INTEGER)
           AS opposite_days,
       CAST(sum(log_return) AS DECIMAL(18, 8)) AS stock_return,
       CAST(sum(brent_return) AS DECIMAL(18, 8)) AS oil_return,
       CAST(stock_return - oil_return AS DECIMAL(18, 8)) AS divergence,
       CAST(rank() OVER (PARTITION BY month_start ORDER BY abs(divergence) DESC) AS INTEGER) AS divergence_rank
FROM daily_return_panel
WHERE log_return IS NOT NULL AND brent_return IS NOT NULL
GROUP BY ticker, month_start
