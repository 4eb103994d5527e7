-- Silver prices: the current landing of each run date, normalised and
-- validated, then one latest delivery per ticker and UTC trading day.
WITH valid AS ${_valid_quotes},
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY ticker, event_date
        ORDER BY ingestion_timestamp DESC, event_time ASC NULLS LAST,
                 open_price ASC NULLS LAST, high_price ASC NULLS LAST,
                 low_price ASC NULLS LAST, close_price ASC NULLS LAST,
                 volume ASC NULLS LAST, dividends ASC NULLS LAST,
                 stock_splits ASC NULLS LAST) AS rn
    FROM valid
)
SELECT ticker, event_time, open_price, high_price, low_price, close_price, volume,
       dividends, stock_splits, ingestion_timestamp, source_system, event_date,
       year, month, day
FROM ranked WHERE rn = 1
