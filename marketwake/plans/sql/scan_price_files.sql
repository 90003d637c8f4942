WITH documents AS (
    SELECT * EXCLUDE (body), json_extract(CASE WHEN json_valid(body) THEN body END, '$.rows[*]') AS bars
    FROM price_files
), elements AS (
    SELECT * EXCLUDE (bars), CAST(generate_subscripts(bars, 1) - 1 AS INTEGER) AS bar_pos, unnest(bars) AS bar
    FROM documents
), fields AS (
    SELECT *, json_extract_string(bar, '$.date') AS date_text,
           [CASE WHEN json_type(x) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(x AS DOUBLE) END
            FOR x IN json_extract(bar, ['$.open', '$.high', '$.low', '$.close', '$.adj_close', '$.volume',
                                        '$.dividends', '$.stock_splits'])] AS numbers
    FROM elements
)
SELECT file_id, bar_pos, symbol, ingest_date,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') THEN try_cast(date_text AS DATE) END AS trade_date,
       numbers[1] AS open, numbers[2] AS high, numbers[3] AS low, numbers[4] AS close, numbers[5] AS adj_close,
       CASE WHEN numbers[6] = floor(numbers[6]) THEN try_cast(numbers[6] AS BIGINT) END AS volume,
       numbers[7] AS dividends, numbers[8] AS stock_splits
FROM fields
