SELECT
    city,
    request_timestamp::DATE AS request_date,
    count(*) AS raw_rows,
    count(*) - count(DISTINCT raw) AS repeated_rows,
    count(*) FILTER (
        ('' IN (raw.distance_km, raw.driver_eta_min, weather_flag, payment_mode, vehicle_type)) IS NOT FALSE
    ) AS missing_rows,
    count(*) FILTER (
        raw.surge_multiplier NOT SIMILAR TO '([0-9]+(\.[0-9]+)?)?'
        OR raw.final_fare NOT SIMILAR TO '([0-9]+(\.[0-9]+)?)?'
        OR raw.drivers_online_zone NOT SIMILAR TO '[0-9]*'
    ) AS malformed_rows,
    count(*) FILTER (
        try_cast(regexp_extract(raw.distance_km, '^[0-9]+(\.[0-9]+)?$') AS DOUBLE) NOT BETWEEN 0.1 AND 60
        OR try_cast(regexp_extract(raw.final_fare, '^[0-9]+(\.[0-9]+)?$') AS DOUBLE) NOT BETWEEN 10 AND 3000
    ) AS out_of_range_rows
FROM staged
GROUP BY ALL
