-- uses: dated_bars, significant_events
WITH moves AS (
    SELECT *, CASE WHEN open > 0 AND close > 0 AND isfinite(open) AND isfinite(close) THEN ln(close / open) END AS move
    FROM dated_bars
), severe AS (
    SELECT file_date AS trade_date, count(*) AS severe_events, max(severity) AS max_severity
    FROM significant_events
    WHERE severity >= 3
    GROUP BY ALL
)
SELECT symbol, trade_date, first(move ORDER BY fetch_id, row_pos) AS move, severe_events, max_severity
FROM moves JOIN severe USING (trade_date)
WHERE abs(move) >= 0.03
GROUP BY ALL
