SELECT
    zone_type,
    if(min(drivers) < max(drivers) AND min(requests) < max(requests), corr(drivers, requests), NULL) AS correlation
FROM panel JOIN zones_dim USING (zone_id)
WHERE drivers IS NOT NULL
GROUP BY ALL
