SELECT hour_of_day, zone_type, avg(surge_multiplier)::DECIMAL(38, 10)::DECIMAL(38, 2)::DOUBLE AS avg_surge
FROM rides
GROUP BY ALL
