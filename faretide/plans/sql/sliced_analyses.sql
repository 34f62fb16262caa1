WITH sliced AS (
    SELECT 'all' AS slice_name, * FROM rides
    UNION ALL
    SELECT 'one_day', * FROM rides WHERE request_date = '2025-03-30'
    UNION ALL
    SELECT 'april_offices', * FROM rides WHERE request_date >= '2025-04-01' AND zone_type IN ('Business', 'Tech park')
    UNION ALL
    SELECT 'two_cities', * FROM rides WHERE city IN ('Irveskvor', 'Gaumarnish')
    UNION ALL
    SELECT 'airport_week', * FROM rides
    WHERE request_date BETWEEN '2025-03-10' AND '2025-03-16' AND city = 'Irveskvor' AND zone_type = 'Airport'
),
findings AS (
    SELECT
        slice_name,
        zone_type,
        count(*) AS total_rides,
        avg(surge_multiplier)::DECIMAL(38, 10)::DECIMAL(38, 2)::DOUBLE AS avg_surge,
        avg(100 * (ride_status <> 'Completed')::INTEGER)::DECIMAL(38, 10)::DECIMAL(38, 1)::DOUBLE AS cancel_rate_pct,
        (
            100 * sum(paid) FILTER (surge_multiplier > 0) / nullif(fsum(flat_fare) FILTER (completed), 0) - 100
        )::DECIMAL(38, 10)::DECIMAL(38, 1)::DOUBLE AS pct_lift
    FROM sliced
    GROUP BY ALL
),
drivers AS (
    SELECT slice_name, zone_type, avg(drivers_online)::DECIMAL(38, 10)::DECIMAL(38, 0)::DOUBLE AS avg_drivers_online
    FROM sliced JOIN snapshots USING (zone_id, hour_start)
    GROUP BY ALL
),
at_risk AS (
    SELECT slice_name FROM sliced WHERE surge_cancel GROUP BY slice_name, rider_id HAVING count(*) >= 2
)
SELECT f.*, avg_drivers_online, (SELECT count(*) FROM at_risk WHERE slice_name = f.slice_name) AS at_risk_riders
FROM findings f LEFT JOIN drivers d ON d.slice_name = f.slice_name AND d.zone_type IS NOT DISTINCT FROM f.zone_type
