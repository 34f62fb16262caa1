-- Snapshots by clock hour, and supply beside demand for each zone and hour that has one.
snapshots AS (
    SELECT *, date_trunc('hour', snapshot_time) AS hour_start
    FROM driver_supply_snapshot
    WHERE zone_id IS NOT NULL AND snapshot_time IS NOT NULL
),
panel AS (
    SELECT zone_id, hour_start, n_snapshots, drivers, coalesce(n_rides, 0) AS requests, surge
    FROM (
        SELECT zone_id, hour_start, count(*) AS n_snapshots, avg(drivers_online) AS drivers FROM snapshots GROUP BY ALL
    )
    LEFT JOIN (
        SELECT
            zone_id,
            hour_start,
            count(*) AS n_rides,
            -- A quotient of whole numbers, so that equal means are equal doubles.
            (sum(surge_multiplier) * 1000000)::HUGEINT / (count(*) * 1000000) AS surge
        FROM rides
        GROUP BY ALL
    ) USING (zone_id, hour_start)
)
