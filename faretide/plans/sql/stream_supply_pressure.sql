SELECT *, if(drivers_idle > 0, requests / drivers_idle, NULL) AS requests_per_idle_driver
FROM (
    SELECT zone_id, date_trunc('hour', request_timestamp) AS hour_start, count(DISTINCT ride_id) AS requests
    FROM staged
    WHERE ride_id IS NOT NULL
    GROUP BY ALL
)
JOIN (
    SELECT zone_id, hour_start, first(drivers_idle ORDER BY snapshot_time DESC, drivers_idle) AS drivers_idle
    FROM snapshots
    WHERE drivers_idle IS NOT NULL
    GROUP BY ALL
) USING (zone_id, hour_start)
