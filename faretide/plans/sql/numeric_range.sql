SELECT min(km) AS min, max(km) AS max
FROM (SELECT try_cast(regexp_extract(distance_km, '^[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS km FROM stg_rides_raw)
