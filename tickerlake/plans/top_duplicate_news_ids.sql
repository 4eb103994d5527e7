-- The twenty most repeated article ids.
SELECT news_id, count FROM ${duplicate_news_ids}
ORDER BY count DESC, news_id ASC LIMIT 20
