SELECT gaps.zone_id, gap_start, date_diff('hour', gap_start, gap_end) AS gap_hours, count(ride_id) AS rides_affected
FROM (
    SELECT
        zone_id,
        hour_start + INTERVAL 1 HOUR AS gap_start,
        lead(hour_start) OVER (PARTITION BY zone_id ORDER BY hour_start) AS gap_end
    FROM panel
    QUALIFY gap_end > gap_start
) gaps
LEFT JOIN rides ON rides.zone_id = gaps.zone_id AND request_timestamp >= gap_start AND request_timestamp < gap_end
GROUP BY ALL
