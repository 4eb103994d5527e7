-- Current-landing quote rows that fail validation, with the first failed check.
SELECT run_date, landed_at, ticker, extracted_date, reason FROM (
    SELECT run_date, timezone('UTC', landed_at) AS landed_at, ticker, extracted_date,
           CASE WHEN ticker IS NULL OR upper(trim(ticker, ' ')) = '' THEN 'ticker'
                WHEN NOT coalesce(regexp_matches(extracted_date,
                    '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?))?(Z|[+-]\d{2}:\d{2})?$'), false)
                  OR try_cast(
                    regexp_extract(extracted_date, '^(\d{4}-\d{2}-\d{2})', 1) || 'T'
                    || coalesce(nullif(regexp_extract(extracted_date, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)', 1), ''), '00:00:00')
                    || coalesce(nullif(regexp_extract(extracted_date, '(Z|[+-]\d{2}:\d{2})$', 1), ''), 'Z')
                    AS TIMESTAMPTZ) IS NULL THEN 'event_time'
                WHEN open IS NULL THEN 'open' WHEN high IS NULL THEN 'high'
                WHEN low IS NULL THEN 'low' WHEN close IS NULL THEN 'close'
                WHEN volume IS NULL THEN 'volume' END AS reason
    FROM (SELECT q.* FROM quote_landings q
          JOIN (SELECT run_date, max(landed_at) AS latest FROM quote_landings GROUP BY run_date) m
            ON q.run_date = m.run_date AND q.landed_at = m.latest))
WHERE reason IS NOT NULL
