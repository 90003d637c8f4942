-- uses: usable_oil_responses
WITH elements AS (
    SELECT response_id, fetched_at, CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS record_pos,
           unnest(records) AS record
    FROM usable_oil_responses
)
SELECT response_id, record_pos, fetched_at,
       json_extract_string(record, '$.period') AS period,
       json_extract_string(record, '$.product') AS product,
       CASE WHEN regexp_full_match(period, '\d{4}-\d\d-\d\d') THEN try_cast(period AS DATE) END AS price_date,
       CASE WHEN json_type(record, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              OR regexp_full_match(json_extract_string(record, '$.value'), '-?\d+(\.\d+)?')
            THEN try_cast(json_extract_string(record, '$.value') AS DECIMAL(18, 6)) END AS price
FROM elements
