-- Live article ids fetched under two or more tickers.
SELECT news_id, count(DISTINCT ticker) AS ticker_count,
       list_sort(list(DISTINCT ticker)) AS tickers
FROM ${_valid_news}
WHERE source_system = 'Yahoo' AND news_id IS NOT NULL
GROUP BY news_id HAVING count(DISTINCT ticker) >= 2
