SELECT *, row_number() OVER (PARTITION BY zone_type ORDER BY avg_surge DESC, hour_of_day) AS rank
FROM (
    SELECT zone_type, hour_of_day, avg(surge_multiplier)::DECIMAL(38, 10)::DECIMAL(38, 2)::DOUBLE AS avg_surge
    FROM rides
    GROUP BY ALL
)
QUALIFY rank <= 3
