-- Listed tickers whose last bar is over a week before the latest bar, or absent.
WITH s AS ${silver_stocks},
last AS (SELECT ticker, max(event_date) AS last_event_date FROM s GROUP BY ticker)
SELECT w.ticker, l.last_event_date,
       CAST((SELECT max(event_date) FROM s) - l.last_event_date AS INTEGER) AS gap_days
FROM watchlist w LEFT JOIN last l ON l.ticker = w.ticker
WHERE w.removed_on IS NULL
  AND (l.last_event_date IS NULL OR (SELECT max(event_date) FROM s) - l.last_event_date > 7)
