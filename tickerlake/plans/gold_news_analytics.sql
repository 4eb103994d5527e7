-- Daily news activity per ticker and UTC day of silver news.
WITH n AS ${silver_news}
SELECT ticker, CAST(event_time AS DATE) AS event_date,
       count(*) AS news_count, count(DISTINCT provider) AS unique_providers,
       CAST(year(CAST(event_time AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST(event_time AS DATE)) AS INTEGER) AS month
FROM n
GROUP BY ticker, CAST(event_time AS DATE)
