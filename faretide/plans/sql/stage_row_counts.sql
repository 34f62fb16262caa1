SELECT 'raw' AS stage, count(*) AS row_count FROM stg_rides_raw
UNION ALL SELECT 'typed', count(*) FROM typed
UNION ALL SELECT 'outliers_nulled', count(*) FROM fenced
UNION ALL SELECT 'clean', count(*) FROM clean
