-- Article URLs shared by several distinct article ids.
SELECT canonical_url, count(DISTINCT news_id) AS news_ids,
       list_sort(list(DISTINCT news_id)) AS ids
FROM ${silver_news}
WHERE canonical_url IS NOT NULL AND news_id IS NOT NULL
GROUP BY canonical_url HAVING count(DISTINCT news_id) >= 2
