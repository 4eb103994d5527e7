-- Valid deliveries repeated with identical ticker, time, prices and volume.
SELECT ticker, event_time, open_price, high_price, low_price, close_price, volume,
       count(*) AS count
FROM ${_valid_quotes}
GROUP BY ticker, event_time, open_price, high_price, low_price, close_price, volume
HAVING count(*) > 1
