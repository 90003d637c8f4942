WITH RECURSIVE endings AS (
    SELECT ticker, successor
    FROM ticker_changes
    WHERE change_kind = 'end' AND ticker IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY changed_at DESC, change_id DESC) = 1
), walks (path, revisits) AS (
    SELECT [ticker], false FROM endings
    UNION ALL
    SELECT list_append(path, successor), list_contains(path, successor)
    FROM walks JOIN endings ON ticker = path[-1]
    WHERE successor IS NOT NULL AND NOT revisits
)
SELECT path[1] AS ticker,
       if(revisits, NULL, path[-1]) AS final_ticker,
       if(revisits, NULL, CAST(len(path) - 1 AS INTEGER)) AS hops,
       CASE WHEN revisits THEN 'cycle'
            WHEN path[-1] IN (SELECT e.ticker FROM endings e) THEN 'delisted'
            ELSE 'active' END AS outcome
FROM walks
QUALIFY len(path) = max(len(path)) OVER (PARTITION BY path[1])
