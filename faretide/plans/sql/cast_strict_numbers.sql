SELECT ride_id, duration_min::DOUBLE AS duration_min, open_requests_zone, COLUMNS(['dsr', 'base_fare'])::DOUBLE
FROM staged
