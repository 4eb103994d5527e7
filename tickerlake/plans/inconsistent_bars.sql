-- Silver bars whose prices contradict each other or whose volume is negative.
SELECT ticker, event_date, problem FROM (
    SELECT ticker, event_date,
           CASE WHEN high_price < low_price THEN 'high_below_low'
                WHEN open_price < low_price OR open_price > high_price THEN 'open_outside_range'
                WHEN close_price < low_price OR close_price > high_price THEN 'close_outside_range'
                WHEN volume < 0 THEN 'negative_volume' END AS problem
    FROM ${silver_stocks})
WHERE problem IS NOT NULL
