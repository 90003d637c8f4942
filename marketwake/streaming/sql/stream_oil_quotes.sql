-- uses: parse_oil_responses
SELECT product, price_date,
       first(price ORDER BY fetched_at, response_id, record_pos) AS first_price, min(fetched_at) AS first_seen,
       last(price ORDER BY fetched_at, response_id, record_pos DESC) AS latest_price, max(fetched_at) AS last_seen,
       first_price IS DISTINCT FROM latest_price AS revised
FROM parse_oil_responses
WHERE product IS NOT NULL AND price_date IS NOT NULL
GROUP BY product, price_date
