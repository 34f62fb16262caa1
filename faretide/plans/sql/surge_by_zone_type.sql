SELECT
    zone_type,
    avg(surge_multiplier)::DECIMAL(38, 10)::DECIMAL(38, 2)::DOUBLE AS avg_surge,
    avg(final_fare)::DECIMAL(38, 10)::DECIMAL(38, 0)::DOUBLE AS avg_fare,
    count(*) AS total_rides
FROM rides
GROUP BY ALL
