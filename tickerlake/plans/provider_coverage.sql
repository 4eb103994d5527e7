-- Per live news provider: articles, tickers and time span.
SELECT provider, count(*) AS articles, count(DISTINCT ticker) AS tickers,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM ${silver_news}
WHERE source_system = 'Yahoo' AND provider IS NOT NULL
GROUP BY provider
