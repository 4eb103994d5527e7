-- Market event rows per ticker, largest first.
SELECT ticker, count(*) AS row_count FROM ${gold_market_events}
GROUP BY ticker ORDER BY row_count DESC, ticker ASC
