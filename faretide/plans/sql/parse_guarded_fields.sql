SELECT
    ride_id,
    request_timestamp,
    distance_km::DOUBLE AS distance_km,
    drivers_online_zone,
    COLUMNS(['surge_multiplier', 'final_fare', 'driver_eta_min'])::DOUBLE
FROM staged
