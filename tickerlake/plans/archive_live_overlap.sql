-- Ticker-days with rows from both the archive and the live feed.
SELECT ticker, CAST(event_time AS DATE) AS event_date,
       count(*) FILTER (WHERE source_system = 'Kaggle') AS archive_rows,
       count(*) FILTER (WHERE source_system = 'Yahoo') AS live_rows
FROM ${silver_news}
GROUP BY ticker, CAST(event_time AS DATE)
HAVING archive_rows > 0 AND live_rows > 0
