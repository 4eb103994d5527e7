-- Hours from publication to the first landing of each live article, per provider.
WITH v AS ${_valid_news},
first AS (SELECT news_id, min(ingestion_timestamp) AS first_landed_at FROM v
          WHERE source_system = 'Yahoo' AND news_id IS NOT NULL GROUP BY news_id)
SELECT n.provider, count(*) AS articles,
       avg(epoch_us(f.first_landed_at) - epoch_us(n.event_time)) / 3.6e9 AS avg_delay_hours,
       max(epoch_us(f.first_landed_at) - epoch_us(n.event_time)) / 3.6e9 AS max_delay_hours
FROM ${silver_news} n JOIN first f ON f.news_id = n.news_id
WHERE n.source_system = 'Yahoo' AND n.provider IS NOT NULL
GROUP BY n.provider
