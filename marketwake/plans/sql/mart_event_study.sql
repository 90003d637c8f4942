-- uses: named_bars, build_conflict_daily, crude_prices
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS bar FROM named_bars
), stocks AS (
    SELECT b.trade_date, b.ticker, b.company_name, b.close AS stock_close,
           max(n.log_return) FILTER (n.bar = b.bar - 2) AS stock_return_minus2d,
           max(n.log_return) FILTER (n.bar = b.bar - 1) AS stock_return_minus1d,
           max(n.log_return) FILTER (n.bar = b.bar) AS stock_return_0d,
           max(n.log_return) FILTER (n.bar = b.bar + 1) AS stock_return_1d,
           max(n.log_return) FILTER (n.bar = b.bar + 2) AS stock_return_2d
    FROM (SELECT *, bar + unnest([-2, -1, 0, 1, 2]) AS neighbour FROM numbered) b
    JOIN numbered n ON n.ticker = b.ticker AND n.bar = b.neighbour
    GROUP BY ALL
), moves AS (
    SELECT *, [[lag(p, 2) OVER series, p], [lag(p, 1) OVER series, p],
               [p, lead(p, 1) OVER series], [p, lead(p, 2) OVER series]] AS pairs
    FROM (SELECT *, CAST(CAST(price AS DECIMAL(30, 6)) * 1000000 AS HUGEINT) AS p FROM crude_prices)
    WINDOW series AS (PARTITION BY oil_type ORDER BY price_date)
), oil AS (
    SELECT *, [CAST(CAST((x[2] - x[1]) * 10000000 // nullif(x[1], 0) AS DECIMAL(30, 0)) * 0.00001 AS DECIMAL(28, 4))
               FOR x IN pairs] AS pct
    FROM moves
)
SELECT event_date, max_severity, top_event_summary, top_event_category, event_count, hormuz_flag,
       sanctions_count, military_count, security_count, nuclear_count, diplomatic_count,
       stocks.* EXCLUDE (trade_date),
       b.price AS brent_price, b.pct[1] AS brent_pct_change_minus2d, b.pct[2] AS brent_pct_change_minus1d,
       b.pct[3] AS brent_pct_change_1d, b.pct[4] AS brent_pct_change_2d,
       w.price AS wti_price, w.pct[1] AS wti_pct_change_minus2d, w.pct[2] AS wti_pct_change_minus1d,
       w.pct[3] AS wti_pct_change_1d, w.pct[4] AS wti_pct_change_2d
FROM build_conflict_daily
JOIN stocks ON trade_date = event_date
LEFT JOIN oil b ON b.price_date = event_date AND b.oil_type = 'Brent'
LEFT JOIN oil w ON w.price_date = event_date AND w.oil_type = 'WTI'
WHERE max_severity >= 3
