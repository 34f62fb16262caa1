SELECT rider_id, count(paid) AS completed_rides, count(*) FILTER (surge_multiplier > 1.3) AS requests_above_cap
FROM rides
WHERE rider_id IS NOT NULL
GROUP BY ALL
HAVING completed_rides >= 50
