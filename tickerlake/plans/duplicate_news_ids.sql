-- Non-NULL article ids repeated among validated news rows before deduplication.
SELECT news_id, count(*) AS count
FROM ${_valid_news}
WHERE news_id IS NOT NULL
GROUP BY news_id HAVING count(*) > 1
