SELECT request_id, stage,
       CASE WHEN stage NOT IN ('price_ingest', 'price_load', 'event_ingest', 'event_transform', 'event_load')
            THEN 'unknown'
            WHEN backfill THEN 'backfill'
            WHEN stage <> 'price_load' THEN 'routine'
            WHEN trade_dates IS NOT NULL THEN 'explicit-list'
            WHEN trade_date IS NOT NULL THEN 'single'
            ELSE 'daily-yesterday' END AS mode,
       CASE WHEN mode = 'backfill' AND stage = 'price_ingest' THEN DATE '2025-01-01'
            WHEN mode = 'backfill' AND stage <> 'price_load' THEN coalesce(start_date, DATE '2025-01-01')
            WHEN mode = 'routine' THEN run_date - if(ends_with(stage, 'ingest'), 7, 14)
            WHEN mode = 'explicit-list' THEN list_min(trade_dates)
            WHEN mode = 'single' THEN trade_date
            WHEN mode = 'daily-yesterday' THEN run_date - 1 END AS first_date,
       CASE WHEN stage = 'price_ingest' THEN NULL
            WHEN mode = 'backfill' AND stage <> 'price_load' THEN coalesce(end_date, run_date)
            WHEN mode IN ('routine', 'daily-yesterday') THEN run_date - 1
            WHEN mode = 'explicit-list' THEN list_max(trade_dates)
            WHEN mode = 'single' THEN trade_date END AS last_date
FROM run_requests
