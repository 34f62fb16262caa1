SELECT ride_id, request_timestamp FROM staged
