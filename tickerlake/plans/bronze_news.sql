-- The current live news landing of each scraped date, stamped with lineage and its date.
SELECT n.scraped_date, timezone('UTC', n.landed_at) AS landed_at, n.stock, n.news_id, n.title,
       n.summary, n.pub_date, n.provider, n.provider_publish_time, n.canonical_url,
       n.thumbnail, n.language, n.region,
       timezone('UTC', n.landed_at) AS ingestion_timestamp, 'Yahoo' AS source_system,
       n.scraped_date AS date
FROM news_landings n
JOIN (SELECT scraped_date, max(landed_at) AS latest FROM news_landings GROUP BY scraped_date) m
  ON n.scraped_date = m.scraped_date AND n.landed_at = m.latest
