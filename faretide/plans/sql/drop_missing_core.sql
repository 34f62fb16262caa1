SELECT ride_id, request_timestamp, COLUMNS(['surge_multiplier', 'final_fare'])::DOUBLE FROM clean
