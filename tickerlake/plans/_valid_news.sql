-- Live current-landing news and the cleaned archive, normalised and validated.
WITH current_rows AS (
    SELECT n.*
    FROM news_landings n
    JOIN (SELECT scraped_date, max(landed_at) AS latest FROM news_landings GROUP BY scraped_date) m
      ON n.scraped_date = m.scraped_date AND n.landed_at = m.latest
),
live AS (
    SELECT upper(trim(stock, ' ')) AS ticker, trim(title, ' ') AS title,
           trim(summary, ' ') AS summary,
           CASE WHEN regexp_matches(pub_date,
                    '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?))?(Z|[+-]\d{2}:\d{2})?$')
                THEN timezone('UTC', try_cast(
                    regexp_extract(pub_date, '^(\d{4}-\d{2}-\d{2})', 1) || 'T'
                    || coalesce(nullif(regexp_extract(pub_date, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)', 1), ''), '00:00:00')
                    || coalesce(nullif(regexp_extract(pub_date, '(Z|[+-]\d{2}:\d{2})$', 1), ''), 'Z')
                    AS TIMESTAMPTZ))
           END AS event_time,
           trim(provider, ' ') AS provider, trim(news_id, ' ') AS news_id,
           trim(canonical_url, ' ') AS canonical_url, trim(thumbnail, ' ') AS thumbnail,
           'Yahoo' AS source_system, timezone('UTC', landed_at) AS ingestion_timestamp
    FROM current_rows
),
archive_parsed AS (
    SELECT title, stock,
           CASE WHEN regexp_matches(date,
                    '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?))?(Z|[+-]\d{2}:\d{2})?$')
                THEN try_cast(
                    regexp_extract(date, '^(\d{4}-\d{2}-\d{2})', 1) || 'T'
                    || coalesce(nullif(regexp_extract(date, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)', 1), ''), '00:00:00')
                    || coalesce(nullif(regexp_extract(date, '(Z|[+-]\d{2}:\d{2})$', 1), ''), 'Z')
                    AS TIMESTAMPTZ)
           END AS ts
    FROM headline_archive
),
archive AS (
    SELECT upper(trim(stock, ' ')) AS ticker, trim(title, ' ') AS title,
           CAST(NULL AS VARCHAR) AS summary,
           CAST(CAST(timezone('UTC', ts) AS DATE) AS TIMESTAMP) AS event_time,
           CAST(NULL AS VARCHAR) AS provider, CAST(NULL AS VARCHAR) AS news_id,
           CAST(NULL AS VARCHAR) AS canonical_url, CAST(NULL AS VARCHAR) AS thumbnail,
           'Kaggle' AS source_system, TIMESTAMP '2025-07-01 00:00:00' AS ingestion_timestamp
    FROM archive_parsed
    WHERE ts IS NOT NULL AND stock IS NOT NULL AND stock <> ''
),
valid AS (
    SELECT * FROM (SELECT * FROM archive UNION ALL SELECT * FROM live)
    WHERE ticker IS NOT NULL AND title IS NOT NULL AND event_time IS NOT NULL
)
SELECT * FROM valid
