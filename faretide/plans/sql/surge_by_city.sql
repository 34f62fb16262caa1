SELECT city, avg(surge_multiplier)::DECIMAL(38, 10)::DECIMAL(38, 2)::DOUBLE AS avg_surge, count(*) AS total_rides
FROM rides
GROUP BY ALL
