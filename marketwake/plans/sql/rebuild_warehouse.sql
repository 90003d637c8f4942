-- uses: mart_daily_signals, mart_event_study, mart_category_impact
SELECT 'build_dim_date' AS stage, count(*) AS row_count, min(full_date) AS first_date, max(full_date) AS last_date
FROM build_dim_date
UNION ALL SELECT 'refresh_silver_prices', count(*), min(trade_date), max(trade_date) FROM refresh_silver_prices
UNION ALL SELECT 'build_gold_prices', count(*), min(trade_date), max(trade_date) FROM build_gold_prices
UNION ALL SELECT 'load_price_fact', count(*), min(trade_date), max(trade_date) FROM load_price_fact
UNION ALL SELECT 'build_oil_fact', count(*), min(price_date), max(price_date) FROM crude_prices
UNION ALL SELECT 'build_conflict_daily', count(*), min(event_date), max(event_date) FROM build_conflict_daily
UNION ALL SELECT 'mart_daily_signals', count(*), min(trade_date), max(trade_date) FROM mart_daily_signals
UNION ALL SELECT 'mart_event_study', count(*), min(event_date), max(event_date) FROM mart_event_study
UNION ALL SELECT 'mart_category_impact', count(*), NULL, NULL FROM mart_category_impact
