-- Live and archive news rows that fail validation, with the first failed check.
WITH live AS (
    SELECT n.* FROM news_landings n
    JOIN (SELECT scraped_date, max(landed_at) AS latest FROM news_landings GROUP BY scraped_date) m
      ON n.scraped_date = m.scraped_date AND n.landed_at = m.latest
),
rows AS (
    SELECT 'Yahoo' AS source_system, stock AS ticker, title, pub_date AS raw_time,
           CASE WHEN regexp_matches(pub_date,
                    '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?))?(Z|[+-]\d{2}:\d{2})?$')
                THEN try_cast(
                    regexp_extract(pub_date, '^(\d{4}-\d{2}-\d{2})', 1) || 'T'
                    || coalesce(nullif(regexp_extract(pub_date, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)', 1), ''), '00:00:00')
                    || coalesce(nullif(regexp_extract(pub_date, '(Z|[+-]\d{2}:\d{2})$', 1), ''), 'Z')
                    AS TIMESTAMPTZ) END AS t
    FROM live
    UNION ALL
    SELECT 'Kaggle', stock, title, date, CAST(date AS TIMESTAMPTZ) FROM ${clean_headlines}
)
SELECT source_system, ticker, title, raw_time,
       CASE WHEN ticker IS NULL THEN 'ticker' WHEN title IS NULL THEN 'title'
            ELSE 'event_time' END AS reason
FROM rows
WHERE ticker IS NULL OR title IS NULL OR t IS NULL
