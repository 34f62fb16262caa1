SELECT table_name, count(raw_value) AS offending_values, if(offending_values = 0, 'pass', 'fail') AS verdict
FROM unnest(['stg_rides_raw', 'ride_updates']) AS tables (table_name)
LEFT JOIN strict_offenders USING (table_name)
GROUP BY table_name
