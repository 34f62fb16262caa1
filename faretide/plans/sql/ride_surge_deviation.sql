SELECT
    ride_id,
    rider_id,
    zone_type,
    surge_multiplier::DOUBLE AS surge_multiplier,
    usual::DECIMAL(38, 2)::DOUBLE AS zone_avg_surge,
    (surge_multiplier - usual)::DECIMAL(38, 2)::DOUBLE AS diff_from_zone_avg
FROM (SELECT *, (avg(surge_multiplier) OVER (PARTITION BY zone_type))::DECIMAL(30, 12) AS usual FROM rides)
