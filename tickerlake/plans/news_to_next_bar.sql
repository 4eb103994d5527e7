-- Every silver article with the first bar of its ticker on or after its UTC day.
WITH n AS ${silver_news}, s AS ${silver_stocks}, g AS ${gold_stock_analytics}
SELECT n.ticker, n.news_id, n.title, n.event_time AS news_time,
       (SELECT min(s.event_date) FROM s
        WHERE s.ticker = n.ticker AND s.event_date >= CAST(n.event_time AS DATE)) AS bar_date,
       (SELECT g.price_change_percent FROM g
        WHERE g.ticker = n.ticker AND CAST(g.event_time AS DATE) = (
            SELECT min(s.event_date) FROM s
            WHERE s.ticker = n.ticker AND s.event_date >= CAST(n.event_time AS DATE))
       ) AS price_change_percent
FROM n
