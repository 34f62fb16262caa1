SELECT
    ride_id,
    update_id,
    received_at,
    ride_status,
    cancel_reason,
    COLUMNS(['surge_multiplier', 'final_fare'])::DOUBLE,
    count(*) OVER (PARTITION BY ride_id) AS versions
FROM (SELECT DISTINCT * FROM parsed WHERE origin = 'ride_updates' AND ride_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY received_at DESC, update_id DESC) = 1
