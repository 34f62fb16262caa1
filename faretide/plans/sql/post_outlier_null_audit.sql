SELECT
    count(*) AS total_rows,
    total_rows - count(distance_km) AS null_distance,
    total_rows - count(final_fare) AS null_fare,
    total_rows - count(surge_multiplier) AS null_surge,
    total_rows - count(driver_eta_min) AS null_eta,
    total_rows - count(request_timestamp) AS null_timestamp
FROM fenced
