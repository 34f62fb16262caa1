SELECT
    table_name,
    coalesce(sum(n), 0)::BIGINT AS total_rows,
    coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS null_keys,
    count(key) FILTER (n > 1) AS duplicate_keys
FROM unnest(['stg_rides_raw', 'ride_updates', 'zones_dim', 'driver_supply_snapshot']) AS tables (table_name)
LEFT JOIN (
    SELECT 'stg_rides_raw' AS table_name, ride_id AS key, count(*) AS n FROM stg_rides_raw GROUP BY ALL
    UNION ALL
    SELECT 'ride_updates', update_id::VARCHAR, count(*) FROM ride_updates GROUP BY ALL
    UNION ALL
    SELECT 'zones_dim', zone_id, count(*) FROM zones_dim GROUP BY ALL
    UNION ALL
    SELECT 'driver_supply_snapshot', snapshot_time || '|' || zone_id, count(*) FROM driver_supply_snapshot GROUP BY ALL
) USING (table_name)
GROUP BY table_name
