SELECT
    file_name,
    fields[1] AS ride_id, fields[2] AS city, fields[3] AS zone_id, fields[4] AS zone_name, fields[5] AS zone_type,
    fields[6] AS request_timestamp, fields[7] AS vehicle_type, fields[8] AS distance_km, fields[9] AS duration_min,
    fields[10] AS drivers_online_zone, fields[11] AS open_requests_zone, fields[12] AS dsr,
    fields[13] AS surge_multiplier, fields[14] AS base_fare, fields[15] AS final_fare, fields[16] AS driver_eta_min,
    fields[17] AS weather_flag, fields[18] AS event_flag, fields[19] AS ride_status, fields[20] AS cancel_reason,
    fields[21] AS rider_id, fields[22] AS driver_id, fields[23] AS payment_mode
FROM loaded_records
WHERE source = 'rides'
