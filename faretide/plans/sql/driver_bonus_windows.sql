SELECT
    zone_id,
    row_number() OVER (PARTITION BY zone_id ORDER BY unmet_requests DESC, day_type, hour_of_day) AS rank,
    * EXCLUDE (zone_id)
FROM (
    SELECT
        zone_id,
        day_type,
        hour_of_day,
        count(*) AS requests,
        count(*) FILTER (surge_cancel OR ride_status = 'No_Driver_Found') AS unmet_requests,
        avg(surge_multiplier) AS avg_surge
    FROM rides
    GROUP BY ALL
)
WHERE zone_id IS NOT NULL AND unmet_requests > 0
QUALIFY rank <= 3
