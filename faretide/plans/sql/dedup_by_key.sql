SELECT raw.* EXCLUDE (origin, update_id, received_at) FROM staged WHERE ride_id IS NOT NULL AND copy_no = 1
