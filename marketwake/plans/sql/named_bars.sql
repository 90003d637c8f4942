-- uses: load_price_fact
SELECT f.*, ticker, company_name, coalesce(sector, 'unknown') AS sector, coalesce(subsector, 'unknown') AS subsector,
       is_benchmark
FROM load_price_fact f JOIN dim_ticker USING (ticker_sk)
