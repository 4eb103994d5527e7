-- Tickers linked through shared live article ids, with the least reachable
-- ticker as the component and the component's node count.
WITH RECURSIVE
v AS (SELECT * FROM ${_valid_news} WHERE source_system = 'Yahoo' AND news_id IS NOT NULL),
m AS (SELECT DISTINCT news_id, ticker FROM v),
edges AS (
    SELECT DISTINCT a.ticker AS src, b.ticker AS dst
    FROM m a JOIN m b ON a.news_id = b.news_id AND a.ticker <> b.ticker
),
reach(node, hit) AS (
    SELECT DISTINCT src, src FROM edges
    UNION
    SELECT reach.node, edges.dst FROM reach JOIN edges ON reach.hit = edges.src
),
labels AS (SELECT node AS ticker, min(hit) AS component FROM reach GROUP BY node)
SELECT ticker, component, count(*) OVER (PARTITION BY component) AS size FROM labels
