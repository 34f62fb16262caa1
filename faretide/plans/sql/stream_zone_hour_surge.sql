SELECT
    zone_id,
    date_trunc('hour', request_timestamp) AS hour_start,
    count(*) AS requests,
    avg(raw.surge_multiplier::DOUBLE) AS avg_surge,
    max(raw.surge_multiplier::DOUBLE) AS max_surge,
    count(*) FILTER (ride_status <> 'Completed') AS cancelled
FROM (SELECT DISTINCT * EXCLUDE (copy_no) FROM staged)
WHERE COLUMNS(['ride_id', 'zone_id', 'request_timestamp']) IS NOT NULL
    AND raw.surge_multiplier SIMILAR TO '[0-9]+(\.[0-9]+)?'
GROUP BY ALL
