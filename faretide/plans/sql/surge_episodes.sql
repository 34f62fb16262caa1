WITH high_hours AS (
    SELECT zone_id, hour_start FROM rides GROUP BY ALL HAVING sum(surge_multiplier - 1.5) >= 0
),
starts AS (
    SELECT zone_id, hour_start AS episode_start
    FROM (FROM high_hours EXCEPT SELECT zone_id, hour_start + INTERVAL 1 HOUR FROM high_hours)
)
SELECT
    starts.zone_id,
    episode_start,
    count(DISTINCT hour_start) AS episode_hours,
    count(*) AS rides,
    max(surge_multiplier)::DOUBLE AS peak_surge,
    count(*) FILTER (cancelled) AS cancelled_rides
FROM (FROM rides SEMI JOIN high_hours USING (zone_id, hour_start)) high
ASOF JOIN starts ON high.zone_id = starts.zone_id AND hour_start >= episode_start
GROUP BY ALL
