-- Closes divided by the product of the ticker's later split ratios.
WITH s AS ${silver_stocks},
splits AS (SELECT ticker, event_date, stock_splits AS ratio FROM s
           WHERE stock_splits IS NOT NULL AND NOT isnan(stock_splits) AND stock_splits <> 0)
SELECT s.ticker, s.event_date, s.close_price,
       coalesce((SELECT product(ratio) FROM splits p
                 WHERE p.ticker = s.ticker AND p.event_date > s.event_date), 1.0) AS split_factor,
       s.close_price / coalesce((SELECT product(ratio) FROM splits p
                 WHERE p.ticker = s.ticker AND p.event_date > s.event_date), 1.0) AS adj_close
FROM s
