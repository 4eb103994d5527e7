-- One row count per gold table.
SELECT 'market_events' AS table_name, count(*) AS row_count FROM ${gold_market_events}
UNION ALL
SELECT 'stock_analytics', count(*) FROM ${gold_stock_analytics}
UNION ALL
SELECT 'news_analytics', count(*) FROM ${gold_news_analytics}
