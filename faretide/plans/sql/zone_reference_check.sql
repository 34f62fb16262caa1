SELECT
    seen.zone_id,
    listed.zone_id IS NOT NULL AS known_zone,
    count(ride_id) AS rides,
    count(is_snapshot) AS snapshots,
    if(known_zone, count(ride_id) FILTER (seen.zone_name IS DISTINCT FROM listed.zone_name), NULL) AS name_mismatches,
    if(known_zone, count(ride_id) FILTER (seen.city IS DISTINCT FROM listed.city), NULL) AS city_mismatches,
    if(known_zone, count(ride_id) FILTER (seen.zone_type IS DISTINCT FROM listed.zone_type), NULL) AS type_mismatches
FROM (
    FROM clean
    UNION ALL BY NAME
    SELECT zone_id, true AS is_snapshot FROM driver_supply_snapshot
    UNION ALL BY NAME
    SELECT zone_id FROM zones_dim
) seen
LEFT JOIN zones_dim listed ON seen.zone_id = listed.zone_id
GROUP BY seen.zone_id, listed.zone_id
