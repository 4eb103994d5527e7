-- The current landing of each run date, stamped with lineage and its date.
SELECT q.run_date, timezone('UTC', q.landed_at) AS landed_at, q.open, q.high, q.low, q.close,
       q.volume, q.dividends, q.stock_splits, q.ticker, q.extracted_date,
       timezone('UTC', q.landed_at) AS ingestion_timestamp, 'Yahoo' AS source_system,
       q.run_date AS date
FROM quote_landings q
JOIN (SELECT run_date, max(landed_at) AS latest FROM quote_landings GROUP BY run_date) m
  ON q.run_date = m.run_date AND q.landed_at = m.latest
