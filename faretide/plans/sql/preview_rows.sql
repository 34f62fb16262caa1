FROM stg_rides_raw ORDER BY ALL NULLS LAST LIMIT 10
