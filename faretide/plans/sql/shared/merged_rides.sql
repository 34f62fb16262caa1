-- The clean rides after the update feed has been merged under the first build's fences and medians.
winning_updates AS (
    SELECT parsed.* EXCLUDE (origin, received_at, raw) REPLACE (
        if(distance_km BETWEEN d.low AND d.high, distance_km, usual_distance) AS distance_km,
        if(driver_eta_min BETWEEN e.low AND e.high, driver_eta_min, usual_eta) AS driver_eta_min
    )
    FROM parsed
    LEFT JOIN medians USING (zone_type)
    LEFT JOIN fences d ON d.column_name = 'distance_km'
    LEFT JOIN fences f ON f.column_name = 'final_fare'
    LEFT JOIN fences e ON e.column_name = 'driver_eta_min'
    WHERE origin = 'ride_updates' AND final_fare BETWEEN f.low AND f.high
        AND ride_id IS NOT NULL AND surge_multiplier IS NOT NULL AND request_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY received_at DESC, update_id DESC) = 1
),
merged AS (
    SELECT *, NULL::BIGINT AS update_id, 'unchanged' AS change_type FROM clean ANTI JOIN winning_updates USING (ride_id)
    UNION ALL BY NAME
    SELECT *, if(ride_id IN (SELECT ride_id FROM clean), 'updated', 'inserted') AS change_type FROM winning_updates
)
