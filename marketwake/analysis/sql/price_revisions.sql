-- uses: snapshot_log_returns
SELECT n.symbol, n.trade_date, n.ingest_date, o.ingest_date AS previous_ingest_date,
       if(o.close IS NOT DISTINCT FROM n.close AND o.volume IS NOT DISTINCT FROM n.volume, 'adjustment', 'restatement')
           AS kind,
       o.close AS old_close, n.close AS new_close, o.adj_close AS old_adj_close, n.adj_close AS new_adj_close,
       o.volume AS old_volume, n.volume AS new_volume
FROM snapshot_log_returns n
ASOF JOIN snapshot_log_returns o
  ON n.symbol = o.symbol AND n.trade_date = o.trade_date AND n.ingest_date > o.ingest_date
WHERE kind = 'restatement' OR o.adj_close IS DISTINCT FROM n.adj_close
