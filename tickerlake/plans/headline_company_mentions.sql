-- Every silver headline with each watchlist company whose words it has, in order.
WITH titles AS (
    SELECT *, ' ' || array_to_string(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+'), ' ') || ' ' AS words
    FROM ${silver_news}
),
names AS (
    SELECT ticker AS named_ticker,
           array_to_string(regexp_extract_all(lower(company), '[\p{L}\p{Nd}]+'), ' ') AS name
    FROM watchlist
)
SELECT ticker, news_id, title, event_time, named_ticker, ticker = named_ticker AS is_own
FROM titles JOIN names ON name <> '' AND contains(words, ' ' || name || ' ')
