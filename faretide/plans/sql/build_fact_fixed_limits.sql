WITH limited AS (
    SELECT * REPLACE (
        if(distance_km BETWEEN 0.1 AND 60, distance_km, NULL) AS distance_km,
        if(final_fare BETWEEN 10 AND 3000, final_fare, NULL) AS final_fare
    )
    FROM typed
),
usual AS (
    SELECT
        zone_type,
        median(distance_km::DECIMAL(24, 7))::DECIMAL(18, 6) AS usual_distance,
        median(driver_eta_min::DECIMAL(24, 7))::DECIMAL(18, 6) AS usual_eta
    FROM limited
    GROUP BY zone_type
)
SELECT limited.* REPLACE (
    coalesce(distance_km, usual_distance)::DOUBLE AS distance_km, duration_min::DOUBLE AS duration_min,
    dsr::DOUBLE AS dsr, surge_multiplier::DOUBLE AS surge_multiplier, base_fare::DOUBLE AS base_fare,
    final_fare::DOUBLE AS final_fare, coalesce(driver_eta_min, usual_eta)::DOUBLE AS driver_eta_min
)
FROM limited LEFT JOIN usual USING (zone_type)
WHERE request_timestamp IS NOT NULL AND surge_multiplier IS NOT NULL AND final_fare IS NOT NULL
