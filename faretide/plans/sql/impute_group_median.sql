WITH exact_medians AS (
    SELECT
        zone_type,
        median(distance_km::DECIMAL(24, 7)) AS usual_distance,
        median(driver_eta_min::DECIMAL(24, 7)) AS usual_eta
    FROM fenced
    GROUP BY zone_type
)
SELECT
    ride_id,
    fenced.zone_type,
    coalesce(fenced.distance_km, usual_distance)::DOUBLE AS distance_km,
    coalesce(fenced.driver_eta_min, usual_eta)::DOUBLE AS driver_eta_min,
    fenced.distance_km IS NULL AND usual_distance IS NOT NULL AS distance_filled,
    fenced.driver_eta_min IS NULL AND usual_eta IS NOT NULL AS eta_filled
FROM fenced LEFT JOIN exact_medians USING (zone_type)
