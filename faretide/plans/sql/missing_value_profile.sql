SELECT
    count(*) - count(nullif(distance_km, '')) AS null_distance,
    count(*) - count(nullif(driver_eta_min, '')) AS null_eta,
    count(*) - count(nullif(weather_flag, '')) AS null_weather,
    count(*) - count(nullif(payment_mode, '')) AS null_payment,
    count(*) - count(nullif(vehicle_type, '')) AS null_vehicle
FROM stg_rides_raw
