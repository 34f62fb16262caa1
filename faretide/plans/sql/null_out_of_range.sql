SELECT
    ride_id,
    if(distance_km BETWEEN 0.1 AND 60, distance_km, NULL)::DOUBLE AS distance_km,
    if(final_fare BETWEEN 10 AND 3000, final_fare, NULL)::DOUBLE AS final_fare,
    if(driver_eta_min >= 0, driver_eta_min, NULL)::DOUBLE AS driver_eta_min,
    if(distance_km NOT BETWEEN 0.1 AND 60, 1, 0)::BIGINT
        + if(final_fare NOT BETWEEN 10 AND 3000, 1, 0)
        + if(driver_eta_min < 0, 1, 0) AS values_nulled
FROM typed
