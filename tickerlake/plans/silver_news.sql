-- Silver news: live current-landing rows and the cleaned archive, normalised
-- and validated; one row per article id, every id-less row kept.
WITH valid AS ${_valid_news},
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY news_id
        ORDER BY ingestion_timestamp DESC, ticker ASC NULLS LAST, title ASC NULLS LAST,
                 summary ASC NULLS LAST, event_time ASC NULLS LAST, provider ASC NULLS LAST,
                 canonical_url ASC NULLS LAST, thumbnail ASC NULLS LAST,
                 source_system ASC NULLS LAST) AS rn
    FROM valid
)
SELECT ticker, title, summary, event_time, provider, news_id, canonical_url, thumbnail,
       source_system, ingestion_timestamp,
       CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month,
       CAST(day(event_time) AS INTEGER) AS day
FROM ranked WHERE news_id IS NULL OR rn = 1
