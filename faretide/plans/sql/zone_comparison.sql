SELECT zones_dim.*, count(ride_id) AS total_rides, avg(surge_multiplier) AS avg_surge
FROM zones_dim LEFT JOIN rides USING (zone_id)
GROUP BY ALL
