-- uses: usable_oil_responses, parse_oil_responses
WITH snapshots AS (
    SELECT desk, CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS ingest_date,
           last(response_id ORDER BY fetched_at, response_id) AS response_id
    FROM usable_oil_responses
    GROUP BY ALL
)
SELECT CAST(strftime(price_date, '%Y%m%d') AS INTEGER) AS date_sk, if(product = 'EPCBRENT', 'Brent', 'WTI') AS oil_type,
       price, desk, ingest_date
FROM snapshots JOIN parse_oil_responses USING (response_id)
WHERE product IN ('EPCBRENT', 'EPCWTI') AND price_date BETWEEN DATE '2025-01-01' AND DATE '2030-12-31'
QUALIFY row_number() OVER (PARTITION BY product, price_date ORDER BY fetched_at DESC, response_id DESC, record_pos) = 1
