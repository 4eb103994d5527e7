-- The ten tickers with the most live silver news rows (exact counts).
SELECT ticker, count(*) AS est_rows FROM ${silver_news}
WHERE source_system = 'Yahoo'
GROUP BY ticker ORDER BY est_rows DESC, ticker ASC LIMIT 10
