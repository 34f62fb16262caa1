SELECT hour_of_day, day_type, avg(dsr)::DECIMAL(38, 10)::DECIMAL(38, 2)::DOUBLE AS avg_dsr
FROM rides
GROUP BY ALL
