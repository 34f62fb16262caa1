SELECT
    zone_id,
    request_date,
    hour_of_day,
    zones_dim.city,
    zones_dim.zone_type,
    day_type,
    count(*) AS rides,
    count(*) FILTER (surge_multiplier > 1) AS surged_rides,
    count(paid) AS completed_rides,
    sum(surge_multiplier)::DOUBLE AS surge_sum,
    coalesce(sum(paid), 0)::DOUBLE AS revenue,
    coalesce(sum(paid - flat_fare), 0) AS surge_revenue
FROM rides LEFT JOIN zones_dim USING (zone_id)
GROUP BY ALL
