SELECT
    factor,
    count(DISTINCT member) AS n_groups,
    if(min(x) < max(x), 100 * var_pop(group_mean) / var_pop(x), NULL) AS explained_pct
FROM (
    SELECT
        factor,
        surge_multiplier AS x,
        CASE
            WHEN ride_id IS NULL THEN NULL
            WHEN factor = 'city' THEN [city]
            WHEN factor = 'zone_id' THEN [zone_id]
            WHEN factor = 'zone_type' THEN [zone_type]
            WHEN factor = 'hour' THEN [hour_of_day::VARCHAR]
            ELSE [zone_type, hour_of_day::VARCHAR]
        END AS member,
        avg(surge_multiplier) OVER (PARTITION BY factor, member) AS group_mean
    FROM unnest(['city', 'zone_id', 'zone_type', 'hour', 'zone_type_hour']) AS factors (factor)
    LEFT JOIN rides ON true
)
GROUP BY factor
