SELECT
    ride_id,
    zone_id,
    raw.request_timestamp,
    raw.surge_multiplier,
    raw.final_fare,
    CASE
        WHEN ride_id IS NULL THEN 'null_key'
        WHEN copy_no > 1 THEN 'duplicate'
        WHEN staged.request_timestamp IS NULL THEN 'bad_timestamp'
        WHEN staged.surge_multiplier IS NULL THEN 'bad_multiplier'
        WHEN staged.final_fare IS NULL THEN 'bad_fare'
        ELSE 'fare_outlier'
    END AS reason
FROM staged
WHERE ride_id IS NULL OR copy_no > 1 OR ride_id NOT IN (SELECT ride_id FROM clean)
