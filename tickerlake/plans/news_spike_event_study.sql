-- Average moves from five bars before to five bars after unusually heavy news days.
WITH bars AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY event_date) AS bar
    FROM ${trailing_price_features}
),
moves AS (
    SELECT (b.bar - e.bar)::INTEGER AS bar_offset, b.return_1
    FROM ${news_count_anomalies} a
    JOIN bars e ON e.ticker = a.ticker AND e.event_date = a.event_date
    JOIN bars b ON b.ticker = e.ticker AND b.bar BETWEEN e.bar - 5 AND e.bar + 5
    WHERE b.return_1 IS NOT NULL
)
SELECT o::INTEGER AS bar_offset, count(return_1) AS events, avg(return_1) AS avg_return,
       avg((return_1 > 0)::INTEGER) AS share_up
FROM range(-5, 6) r(o) LEFT JOIN moves ON bar_offset = o
GROUP BY o
