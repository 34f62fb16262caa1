SELECT
    avg(surge_multiplier) AS avg_surge,
    avg(if(surge_multiplier > 1, 100, 0)) AS pct_rides_surged,
    coalesce(sum(paid - flat_fare), 0) AS total_surge_revenue,
    avg(dsr) AS avg_dsr
FROM rides
