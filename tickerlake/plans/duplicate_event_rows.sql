-- Rows beyond the distinct complete (ticker, event_time, news_id) keys.
SELECT total_rows, unique_events, total_rows - unique_events AS duplicate_rows
FROM (
    SELECT count(*) AS total_rows,
           count(DISTINCT CASE WHEN ticker IS NOT NULL AND event_time IS NOT NULL
                                    AND news_id IS NOT NULL
                               THEN (ticker, event_time, news_id) END) AS unique_events
    FROM ${gold_market_events}
)
