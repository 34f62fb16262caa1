SELECT
    ride_id,
    fenced.distance_km::DOUBLE AS distance_km,
    fenced.final_fare::DOUBLE AS final_fare,
    fenced.driver_eta_min::DOUBLE AS driver_eta_min,
    fenced.distance_km IS DISTINCT FROM typed.distance_km AS distance_outlier,
    fenced.final_fare IS DISTINCT FROM typed.final_fare AS fare_outlier,
    fenced.driver_eta_min IS DISTINCT FROM typed.driver_eta_min AS eta_outlier
FROM typed JOIN fenced USING (ride_id)
