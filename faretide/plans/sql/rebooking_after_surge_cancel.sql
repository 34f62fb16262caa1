SELECT
    cancel.ride_id,
    cancel.rider_id,
    later.ride_id AS next_ride_id,
    date_diff('second', cancel.request_timestamp, later.request_timestamp) AS wait_seconds,
    (later.surge_multiplier - cancel.surge_multiplier)::DOUBLE AS surge_change,
    coalesce(later.completed, false) AS recovered
FROM (FROM rides WHERE surge_cancel AND rider_id IS NOT NULL) cancel
LEFT JOIN rides later
    ON later.rider_id = cancel.rider_id
    AND later.request_timestamp > cancel.request_timestamp
    AND later.request_timestamp <= cancel.request_timestamp + INTERVAL 1800 SECOND
QUALIFY row_number() OVER (PARTITION BY cancel.ride_id ORDER BY later.request_timestamp, later.ride_id) = 1
