SELECT
    file_name,
    fields[1] AS zone_id,
    read_time AS snapshot_time,
    read_counts[1] AS drivers_online,
    read_counts[2] AS drivers_on_trip,
    read_counts[3] AS drivers_idle
FROM loaded_records
WHERE source = 'supply'
