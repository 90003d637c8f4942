-- uses: parse_oil_responses
SELECT product, price_date, price
FROM parse_oil_responses
WHERE product IS NOT NULL AND price_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product, price_date ORDER BY fetched_at DESC, response_id DESC, record_pos) = 1
