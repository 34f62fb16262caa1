SELECT
    city,
    zone_type,
    count(*) AS rides,
    count(*) FILTER (surge_multiplier > cap_low) AS rides_over_cap,
    count(*) FILTER (surge_multiplier > cap_low AND surge_cancel) AS surge_cancels_over_cap,
    coalesce(sum(paid), 0)::DOUBLE AS actual_revenue,
    coalesce(sum(if(surge_multiplier > cap_low, paid::DOUBLE * cap_low / surge_multiplier, paid)), 0) AS capped_revenue
FROM rides LEFT JOIN caps USING (zone_type)
GROUP BY ALL
