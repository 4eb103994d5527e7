-- Rows held by every table the refresh writes.
SELECT 'bronze_stocks' AS table_name, count(*) AS row_count FROM ${bronze_stocks}
UNION ALL SELECT 'bronze_news', count(*) FROM ${bronze_news}
UNION ALL SELECT 'bronze_headlines', count(*) FROM ${clean_headlines}
UNION ALL SELECT 'silver_stocks', count(*) FROM ${silver_stocks}
UNION ALL SELECT 'silver_news', count(*) FROM ${silver_news}
UNION ALL SELECT 'market_events', count(*) FROM ${gold_market_events}
UNION ALL SELECT 'stock_analytics', count(*) FROM ${gold_stock_analytics}
UNION ALL SELECT 'news_analytics', count(*) FROM ${gold_news_analytics}
