-- Rows of each serving table, and how many share their key with others.
WITH groups AS (
    SELECT 'market_events' AS table_name, count(*) AS n
    FROM ${gold_market_events} GROUP BY ticker, event_time, news_id
    UNION ALL
    SELECT 'stock_analytics', count(*) FROM ${gold_stock_analytics} GROUP BY ticker, event_time
    UNION ALL
    SELECT 'news_analytics', count(*) FROM ${gold_news_analytics} GROUP BY ticker, event_date
)
SELECT table_name, sum(n)::BIGINT AS row_count,
       max(n) FILTER (WHERE n > 1)::BIGINT AS max_duplicates,
       sum(n - 1) FILTER (WHERE n > 1)::BIGINT AS duplicate_rows,
       count(*) FILTER (WHERE n > 1)::BIGINT AS duplicate_groups
FROM groups GROUP BY table_name
