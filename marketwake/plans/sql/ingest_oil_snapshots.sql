-- uses: usable_oil_responses, parse_oil_responses
WITH snapshots AS (
    SELECT desk, CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS ingest_date,
           last(response_id ORDER BY fetched_at, response_id) AS response_id
    FROM usable_oil_responses
    GROUP BY ALL
)
SELECT desk, ingest_date, record_pos, period, product, price
FROM snapshots JOIN parse_oil_responses USING (response_id)
