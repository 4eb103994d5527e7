-- The serving copy of news analytics after two reloads.
SELECT * FROM ${gold_news_analytics}
