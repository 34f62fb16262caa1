-- Every staged row and every update, typed, with its text kept in `raw`; then the stages of cleaning.
ride_records AS (
    SELECT 'stg_rides_raw' AS origin, NULL::BIGINT AS update_id, NULL::TIMESTAMP AS received_at, * FROM stg_rides_raw
    UNION ALL
    SELECT 'ride_updates', * FROM ride_updates
),
parsed AS (
    SELECT
        * REPLACE (
            try_strptime(
                regexp_extract(request_timestamp, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$').regexp_replace('^0000', ''),
                '%Y-%m-%d %H:%M:%S'
            ) AS request_timestamp,
            nullif(try_cast(regexp_extract(distance_km, '^[0-9]+(\.[0-9]+)?$') AS DECIMAL(18, 6)), 0) AS distance_km,
            try_cast(regexp_extract(surge_multiplier, '^[0-9]+(\.[0-9]+)?$') AS DECIMAL(18, 6)) AS surge_multiplier,
            try_cast(regexp_extract(final_fare, '^[0-9]+(\.[0-9]+)?$') AS DECIMAL(18, 6)) AS final_fare,
            try_cast(regexp_extract(driver_eta_min, '^[0-9]+(\.[0-9]+)?$') AS DECIMAL(18, 6)) AS driver_eta_min,
            try_cast(regexp_extract(drivers_online_zone, '^[0-9]+$') AS INTEGER) AS drivers_online_zone,
            try_cast(regexp_extract(open_requests_zone, '^ *[+-]?[0-9]+ *$') AS INTEGER) AS open_requests_zone,
            try_cast(regexp_extract(duration_min, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DECIMAL(18, 6))
                AS duration_min,
            try_cast(regexp_extract(dsr, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DECIMAL(18, 6))
                AS dsr,
            try_cast(regexp_extract(base_fare, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DECIMAL(18, 6))
                AS base_fare
        ),
        ride_records AS raw
    FROM ride_records
),
staged AS (
    SELECT * EXCLUDE (origin, update_id, received_at), row_number() OVER (PARTITION BY ride_id ORDER BY raw) AS copy_no
    FROM parsed
    WHERE origin = 'stg_rides_raw'
),
typed AS (
    SELECT * EXCLUDE (raw, copy_no) FROM staged WHERE ride_id IS NOT NULL AND copy_no = 1
),
sorted_values AS (
    SELECT
        column_name,
        value::DECIMAL(24, 6) AS value,
        (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INTEGER AS place,
        (count(*) OVER (PARTITION BY column_name) - 1)::INTEGER AS last_place
    FROM (UNPIVOT typed ON distance_km, final_fare, driver_eta_min INTO NAME column_name VALUE value)
),
fences AS (
    SELECT
        column_name,
        sum(value * greatest(0, 1 - abs(place - 0.25 * last_place))) AS q1,
        sum(value * greatest(0, 1 - abs(place - 0.75 * last_place))) AS q3,
        2.5 * q1 - 1.5 * q3 AS low,
        2.5 * q3 - 1.5 * q1 AS high
    FROM sorted_values
    GROUP BY column_name
),
fenced AS (
    SELECT typed.* REPLACE (
        if(distance_km BETWEEN d.low AND d.high, distance_km, NULL) AS distance_km,
        if(final_fare BETWEEN f.low AND f.high, final_fare, NULL) AS final_fare,
        if(driver_eta_min BETWEEN e.low AND e.high, driver_eta_min, NULL) AS driver_eta_min
    )
    FROM typed
    LEFT JOIN fences d ON d.column_name = 'distance_km'
    LEFT JOIN fences f ON f.column_name = 'final_fare'
    LEFT JOIN fences e ON e.column_name = 'driver_eta_min'
),
medians AS (
    SELECT
        zone_type,
        median(distance_km::DECIMAL(24, 7))::DECIMAL(18, 6) AS usual_distance,
        median(driver_eta_min::DECIMAL(24, 7))::DECIMAL(18, 6) AS usual_eta
    FROM fenced
    GROUP BY zone_type
),
filled AS (
    SELECT fenced.* REPLACE (
        coalesce(distance_km, usual_distance) AS distance_km, coalesce(driver_eta_min, usual_eta) AS driver_eta_min
    )
    FROM fenced LEFT JOIN medians USING (zone_type)
),
clean AS (
    FROM filled WHERE COLUMNS(['request_timestamp', 'surge_multiplier', 'final_fare']) IS NOT NULL
),
-- The clean rides with the terms that the reports use.
rides AS (
    SELECT
        clean.*,
        coarse_band AS band_of_five,
        surge_band AS band_of_six,
        lower_edge,
        request_timestamp::DATE AS request_date,
        hour(request_timestamp) AS hour_of_day,
        date_trunc('hour', request_timestamp) AS hour_start,
        if(isodow(request_timestamp) >= 6, 'Weekend', 'Weekday') AS day_type,
        coalesce(ride_status = 'Completed', false) AS completed,
        coalesce(ride_status <> 'Completed', false) AS cancelled,
        coalesce(ride_status = 'Cancelled_By_Rider' AND cancel_reason = 'High_Surge_Fare', false) AS surge_cancel,
        if(ride_status = 'Completed', final_fare, NULL) AS paid,
        final_fare / nullif(surge_multiplier, 0) AS flat_fare
    FROM clean JOIN six_bands ON surge_multiplier >= from_multiplier AND surge_multiplier < below_multiplier
)
