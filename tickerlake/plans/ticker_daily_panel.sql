-- One row per bar with its metrics and that day's news activity.
SELECT s.ticker, CAST(s.event_time AS DATE) AS event_date, s.close_price, s.volume,
       s.price_change_percent, s.day_status,
       coalesce(n.news_count, 0) AS news_count, coalesce(n.unique_providers, 0) AS unique_providers
FROM ${gold_stock_analytics} s
LEFT JOIN ${gold_news_analytics} n
  ON n.ticker = s.ticker AND n.event_date = CAST(s.event_time AS DATE)
