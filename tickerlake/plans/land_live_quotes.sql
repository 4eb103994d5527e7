-- The newest bar per fetch and watched ticker, labelled with its local trading day.
SELECT run_date, ticker, open, high, low, close, volume, dividends, stock_splits,
       strftime(timezone(tz, bar_time), '%Y-%m-%d') AS extracted_date
FROM (
    SELECT h.*, row_number() OVER (
        PARTITION BY run_date, ticker
        ORDER BY bar_time DESC, volume DESC NULLS LAST, close DESC NULLS LAST,
                 tz ASC NULLS LAST, open ASC NULLS LAST, high ASC NULLS LAST,
                 low ASC NULLS LAST, dividends ASC NULLS LAST, stock_splits ASC NULLS LAST) AS rn
    FROM price_history h
    WHERE ticker IN (SELECT ticker FROM watchlist))
WHERE rn = 1
