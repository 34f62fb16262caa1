SELECT
    zone_id,
    count(*) AS completed_rides,
    100 * (ratio - 1) AS pct_lift,
    pct_lift - 196 * sqrt(sum((paid - ratio * flat_fare) ** 2)) / sum(flat_fare) AS lift_low,
    pct_lift + 196 * sqrt(sum((paid - ratio * flat_fare) ** 2)) / sum(flat_fare) AS lift_high
FROM (
    SELECT zone_id, paid, flat_fare, sum(paid) OVER same_zone / sum(flat_fare) OVER same_zone AS ratio
    FROM rides
    WHERE zone_id IS NOT NULL AND paid > 0 AND surge_multiplier > 0
    WINDOW same_zone AS (PARTITION BY zone_id)
)
GROUP BY zone_id, ratio
HAVING completed_rides >= 100
