-- Stock analytics loaded by name into an upper-case table with reversed columns.
SELECT CAST(NULL AS VARCHAR) AS LOAD_NOTE, month AS MONTH, year AS YEAR, day_status AS DAY_STATUS,
       trading_range AS TRADING_RANGE, price_change_percent AS PRICE_CHANGE_PERCENT,
       price_change AS PRICE_CHANGE, volume AS VOLUME, low_price AS LOW_PRICE,
       high_price AS HIGH_PRICE, close_price AS CLOSE_PRICE, open_price AS OPEN_PRICE,
       event_time AS EVENT_TIME, ticker AS TICKER
FROM ${gold_stock_analytics}
