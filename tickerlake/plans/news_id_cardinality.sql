-- Total market event rows against distinct non-NULL article ids.
SELECT count(*) AS total_rows, count(DISTINCT news_id) AS unique_news_ids
FROM ${gold_market_events}
