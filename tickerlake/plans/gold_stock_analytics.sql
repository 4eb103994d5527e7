-- Daily price metrics per silver bar. Rounding goes through the decimal text
-- of the double so that 1.005 rounds to 1.01, as Spark does; NaN has no
-- decimal text, so the coalesce passes it through unchanged.
WITH s AS ${silver_stocks}
SELECT ticker, event_time, open_price, close_price, high_price, low_price, volume,
       coalesce(round(TRY_CAST(CAST(close_price - open_price AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE,
                close_price - open_price) AS price_change,
       CASE WHEN open_price <> 0 THEN
           coalesce(round(TRY_CAST(CAST((close_price - open_price) / open_price * 100 AS VARCHAR)
                                   AS DECIMAL(38, 18)), 2)::DOUBLE,
                    (close_price - open_price) / open_price * 100)
       END AS price_change_percent,
       coalesce(round(TRY_CAST(CAST(high_price - low_price AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE,
                high_price - low_price) AS trading_range,
       CASE WHEN close_price > open_price THEN 'GAIN'
            WHEN close_price < open_price THEN 'LOSS' ELSE 'NO_CHANGE' END AS day_status,
       year, month
FROM s
