-- Current-landing quote rows, normalised to silver columns and validated.
WITH current_rows AS (
    SELECT q.*
    FROM quote_landings q
    JOIN (SELECT run_date, max(landed_at) AS latest FROM quote_landings GROUP BY run_date) m
      ON q.run_date = m.run_date AND q.landed_at = m.latest
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_matches(extracted_date,
                    '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?))?(Z|[+-]\d{2}:\d{2})?$')
                THEN try_cast(
                    regexp_extract(extracted_date, '^(\d{4}-\d{2}-\d{2})', 1) || 'T'
                    || coalesce(nullif(regexp_extract(extracted_date, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)', 1), ''), '00:00:00')
                    || coalesce(nullif(regexp_extract(extracted_date, '(Z|[+-]\d{2}:\d{2})$', 1), ''), 'Z')
                    AS TIMESTAMPTZ)
           END AS ts
    FROM current_rows
),
normalized AS (
    SELECT upper(trim(ticker, ' ')) AS ticker,
           timezone('UTC', ts) AS event_time,
           open AS open_price, high AS high_price, low AS low_price, close AS close_price,
           volume, dividends, stock_splits,
           timezone('UTC', landed_at) AS ingestion_timestamp,
           'Yahoo' AS source_system,
           CAST(timezone('UTC', ts) AS DATE) AS event_date,
           run_date
    FROM parsed
),
valid AS (
    SELECT * FROM normalized
    WHERE ticker IS NOT NULL AND ticker <> '' AND event_time IS NOT NULL
      AND open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL
      AND close_price IS NOT NULL AND volume IS NOT NULL
)
SELECT *, CAST(year(event_date) AS INTEGER) AS year, CAST(month(event_date) AS INTEGER) AS month,
       CAST(day(event_date) AS INTEGER) AS day
FROM valid
