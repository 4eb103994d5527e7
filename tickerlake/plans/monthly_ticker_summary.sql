-- Daily price metrics rolled up per ticker and month.
SELECT ticker, year, month, count(*) AS trading_days,
       count(*) FILTER (WHERE day_status = 'GAIN') AS gain_days,
       count(*) FILTER (WHERE day_status = 'LOSS') AS loss_days,
       sum(volume) AS total_volume, avg(trading_range) AS avg_trading_range,
       arg_min(open_price, event_time) AS month_open,
       arg_max(close_price, event_time) AS month_close
FROM ${gold_stock_analytics}
GROUP BY ticker, year, month
