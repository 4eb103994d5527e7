-- Mean absolute percent move per ticker on news days against quiet days.
SELECT ticker, count(*) AS bars, count(*) FILTER (WHERE news_count > 0) AS news_days,
       avg(abs(price_change_percent)) FILTER (WHERE news_count > 0
            AND price_change_percent IS NOT NULL AND NOT isnan(price_change_percent))
            AS mean_abs_move_news,
       avg(abs(price_change_percent)) FILTER (WHERE news_count = 0
            AND price_change_percent IS NOT NULL AND NOT isnan(price_change_percent))
            AS mean_abs_move_quiet
FROM ${ticker_daily_panel}
GROUP BY ticker
