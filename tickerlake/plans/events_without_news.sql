-- Market event rows of bars without a same-day article.
SELECT ticker, event_time, price_change FROM ${gold_market_events} WHERE title IS NULL
