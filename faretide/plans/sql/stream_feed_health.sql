SELECT
    date_trunc('hour', received_at) AS hour_start,
    count(*) AS deliveries,
    count(DISTINCT update_id) AS messages,
    count(DISTINCT update_id) FILTER (delay IS NULL) AS bad_timestamps,
    count(DISTINCT update_id) FILTER (delay > 7200) AS late_messages,
    max(delay) AS max_delay_seconds
FROM (SELECT *, date_diff('second', request_timestamp, date_trunc('second', received_at)) AS delay FROM parsed)
WHERE origin = 'ride_updates'
GROUP BY ALL
