-- Return, 20-bar average and volatility, and drawdown of every usable adjusted close.
WITH closes AS (
    SELECT ticker, event_date, adj_close,
           adj_close / lag(adj_close) OVER (PARTITION BY ticker ORDER BY event_date) - 1 AS return_1
    FROM ${split_adjusted_closes}
    WHERE adj_close > 0 AND NOT isnan(adj_close) AND NOT isinf(adj_close)
)
SELECT ticker, event_date, adj_close, return_1,
       CASE WHEN count(*) OVER w = 20 THEN avg(adj_close) OVER w END AS avg_close_20,
       CASE WHEN count(return_1) OVER w = 20 THEN stddev_samp(return_1) OVER w END AS volatility_20,
       adj_close / max(adj_close) OVER (PARTITION BY ticker ORDER BY event_date) - 1 AS drawdown
FROM closes
WINDOW w AS (PARTITION BY ticker ORDER BY event_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
