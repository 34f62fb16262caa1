SELECT
    earlier.zone_id,
    lag_hours,
    count(*) AS n_pairs,
    if(
        min(earlier.surge) < max(earlier.surge) AND min(later.drivers) < max(later.drivers),
        regr_slope(ln(later.drivers), ln(earlier.surge)),
        NULL
    ) AS elasticity
FROM (SELECT *, unnest(range(4)) AS lag_hours FROM panel WHERE surge > 0) earlier
JOIN panel later ON later.zone_id = earlier.zone_id AND later.hour_start = earlier.hour_start + to_hours(lag_hours)
WHERE later.drivers > 0
GROUP BY ALL
