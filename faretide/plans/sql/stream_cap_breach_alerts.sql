SELECT
    zone_id,
    time_bucket(INTERVAL 15 MINUTE, request_timestamp) - to_minutes(minutes_back) AS window_start,
    count(DISTINCT ride_id) AS breaching_rides,
    max(quoted) AS max_surge
FROM (
    SELECT
        *,
        try_cast(regexp_extract(raw.surge_multiplier, '^[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS quoted,
        unnest([0, 15, 30, 45]) AS minutes_back
    FROM staged JOIN caps USING (zone_type)
)
WHERE COLUMNS(['ride_id', 'zone_id', 'request_timestamp']) IS NOT NULL AND quoted > cap_low
GROUP BY ALL
HAVING breaching_rides >= 3
