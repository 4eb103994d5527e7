-- The twenty most recent ticker-days of news activity.
SELECT * FROM ${gold_news_analytics} ORDER BY event_date DESC, ticker ASC LIMIT 20
