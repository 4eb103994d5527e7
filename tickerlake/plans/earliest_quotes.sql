-- The first twenty silver bars by trading day, then ticker.
SELECT * FROM ${silver_stocks} ORDER BY event_date, ticker LIMIT 20
