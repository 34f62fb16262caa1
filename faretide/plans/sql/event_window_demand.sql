SELECT
    calendar_id,
    event_calendar.zone_id,
    count(ride_id) FILTER (days_back = 0) AS requests,
    avg(surge_multiplier) FILTER (days_back = 0) AS avg_surge,
    count(ride_id) FILTER (days_back = 7) AS baseline_requests,
    avg(surge_multiplier) FILTER (days_back = 7) AS baseline_surge
FROM (SELECT *, unnest([0, 7]) AS days_back FROM event_calendar) event_calendar
LEFT JOIN rides
    ON rides.zone_id = event_calendar.zone_id
    AND request_timestamp >= starts_at - INTERVAL 60 MINUTE - to_days(days_back)
    AND request_timestamp < ends_at - to_days(days_back)
WHERE event_calendar.zone_id IS NOT NULL AND ends_at > starts_at
GROUP BY ALL
