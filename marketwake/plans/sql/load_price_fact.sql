-- uses: build_gold_prices
SELECT * FROM build_gold_prices WHERE year(trade_date) BETWEEN 2025 AND 2030
