-- Ticker-days at least three population deviations above the ticker's mean count.
SELECT ticker, event_date, news_count, z FROM (
    SELECT ticker, event_date, news_count,
           (news_count - avg(news_count) OVER w) / stddev_pop(news_count) OVER w AS z,
           stddev_pop(news_count) OVER w AS sd
    FROM ${gold_news_analytics}
    WINDOW w AS (PARTITION BY ticker))
WHERE sd > 0 AND z >= 3
