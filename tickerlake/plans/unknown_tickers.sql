-- Silver tickers that are not on the watchlist.
SELECT ticker, source, count(*) AS rows
FROM (SELECT ticker, 'stocks' AS source FROM ${silver_stocks}
      UNION ALL SELECT ticker, 'news' FROM ${silver_news})
WHERE ticker NOT IN (SELECT ticker FROM watchlist)
GROUP BY ticker, source
