-- Per ticker and month, the share of trading days with a live article of the day.
WITH covered AS (
    SELECT DISTINCT ticker, CAST(event_time AS DATE) AS event_date
    FROM ${silver_news_per_ticker} WHERE source_system = 'Yahoo'
)
SELECT s.ticker, s.year, s.month, count(*) AS trading_days, count(c.ticker) AS news_days,
       count(c.ticker) / count(*) AS coverage
FROM ${silver_stocks} s LEFT JOIN covered c ON c.ticker = s.ticker AND c.event_date = s.event_date
GROUP BY ALL
