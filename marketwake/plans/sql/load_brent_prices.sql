-- uses: parse_oil_responses
WITH offers AS (
    SELECT *
    FROM parse_oil_responses
    WHERE product = 'EPCBRENT' AND price_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY price_date DESC, record_pos) <= 100
)
SELECT price_date, price, response_id
FROM offers
QUALIFY row_number() OVER (PARTITION BY price_date ORDER BY fetched_at, response_id, record_pos) = 1
