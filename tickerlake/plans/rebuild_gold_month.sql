-- March 2026 of the daily price metrics.
SELECT * FROM ${gold_stock_analytics} WHERE year = 2026 AND month = 3
