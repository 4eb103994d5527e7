-- Silver bars with a dividend or a stock split.
SELECT ticker, event_date, dividends, stock_splits FROM ${silver_stocks}
WHERE dividends > 0 OR (stock_splits IS NOT NULL AND stock_splits <> 0)
