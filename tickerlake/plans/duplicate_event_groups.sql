-- Market event rows repeated on ticker, bar time and article id (NULL ids group together).
SELECT ticker, event_time, news_id, count(*) AS cnt
FROM ${gold_market_events}
GROUP BY ticker, event_time, news_id HAVING count(*) > 1
