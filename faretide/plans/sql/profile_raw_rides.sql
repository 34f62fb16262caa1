SELECT
    count(*) AS total_rows,
    count(*) - count(nullif(distance_km, '')) AS null_distance,
    count(*) - count(nullif(driver_eta_min, '')) AS null_eta,
    count(*) - count(nullif(weather_flag, '')) AS null_weather,
    count(*) - count(nullif(payment_mode, '')) AS null_payment,
    count(*) - count(nullif(vehicle_type, '')) AS null_vehicle,
    (SELECT count(*) FROM staged WHERE copy_no = 2) AS duplicate_keys,
    count(DISTINCT surge_multiplier) FILTER (surge_multiplier NOT SIMILAR TO '[0-9]+(\.[0-9]+)?')
        AS invalid_surge_values,
    min(try_cast(regexp_extract(distance_km, '^[0-9]+(\.[0-9]+)?$') AS DOUBLE)) AS min_distance,
    max(try_cast(regexp_extract(distance_km, '^[0-9]+(\.[0-9]+)?$') AS DOUBLE)) AS max_distance
FROM stg_rides_raw
