SELECT column_name, raw_value, count(*) AS occurrences
FROM stg_rides_raw
UNPIVOT (raw_value FOR column_name IN (distance_km, drivers_online_zone, surge_multiplier, final_fare, driver_eta_min))
WHERE NOT regexp_full_match(raw_value, '[0-9]+(\.[0-9]+)?')
    OR (column_name = 'drivers_online_zone' AND '.' IN raw_value)
GROUP BY ALL
