SELECT * REPLACE (
    distance_km::DOUBLE AS distance_km, duration_min::DOUBLE AS duration_min, dsr::DOUBLE AS dsr,
    surge_multiplier::DOUBLE AS surge_multiplier, base_fare::DOUBLE AS base_fare, final_fare::DOUBLE AS final_fare,
    driver_eta_min::DOUBLE AS driver_eta_min
)
FROM clean
