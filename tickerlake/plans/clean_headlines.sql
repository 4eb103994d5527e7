-- Archive rows whose date parses, as (title, UTC day, stock).
SELECT title, strftime(CAST(timezone('UTC', ts) AS DATE), '%Y-%m-%d') AS date, stock
FROM (
    SELECT title, stock,
           CASE WHEN regexp_matches(date,
                    '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?))?(Z|[+-]\d{2}:\d{2})?$')
                THEN try_cast(
                    regexp_extract(date, '^(\d{4}-\d{2}-\d{2})', 1) || 'T'
                    || coalesce(nullif(regexp_extract(date, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)', 1), ''), '00:00:00')
                    || coalesce(nullif(regexp_extract(date, '(Z|[+-]\d{2}:\d{2})$', 1), ''), 'Z')
                    AS TIMESTAMPTZ)
           END AS ts
    FROM headline_archive)
WHERE ts IS NOT NULL AND stock IS NOT NULL AND stock <> ''
