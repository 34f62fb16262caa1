SELECT
    from_zone_id,
    zone_id AS to_zone_id,
    count(*) AS moves,
    count(DISTINCT driver_id) AS drivers,
    count(*) FILTER (surge_multiplier > earlier_multiplier) AS moves_to_higher_surge
FROM (
    SELECT
        *,
        lag(zone_id) OVER trips AS from_zone_id,
        lag(request_date) OVER trips AS earlier_date,
        lag(surge_multiplier) OVER trips AS earlier_multiplier
    FROM rides
    WHERE completed AND driver_id IS NOT NULL AND zone_id IS NOT NULL
    WINDOW trips AS (PARTITION BY driver_id ORDER BY request_timestamp, ride_id)
)
WHERE earlier_date = request_date AND from_zone_id <> zone_id
GROUP BY ALL
