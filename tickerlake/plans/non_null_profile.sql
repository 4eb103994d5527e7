-- Present values per normalised quote column before validation.
WITH current_rows AS (
    SELECT q.*
    FROM quote_landings q
    JOIN (SELECT run_date, max(landed_at) AS latest FROM quote_landings GROUP BY run_date) m
      ON q.run_date = m.run_date AND q.landed_at = m.latest
)
SELECT count(upper(trim(ticker, ' '))) AS ticker_non_null,
       count(CASE WHEN regexp_matches(extracted_date,
                    '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?))?(Z|[+-]\d{2}:\d{2})?$')
                  THEN try_cast(
                    regexp_extract(extracted_date, '^(\d{4}-\d{2}-\d{2})', 1) || 'T'
                    || coalesce(nullif(regexp_extract(extracted_date, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)', 1), ''), '00:00:00')
                    || coalesce(nullif(regexp_extract(extracted_date, '(Z|[+-]\d{2}:\d{2})$', 1), ''), 'Z')
                    AS TIMESTAMPTZ) END) AS event_time_non_null,
       count(open) AS open_price_non_null, count(high) AS high_price_non_null,
       count(low) AS low_price_non_null, count(close) AS close_price_non_null,
       count(volume) AS volume_non_null, count(dividends) AS dividends_non_null,
       count(stock_splits) AS stock_splits_non_null,
       count(landed_at) AS ingestion_timestamp_non_null,
       count(*) AS source_system_non_null
FROM current_rows
