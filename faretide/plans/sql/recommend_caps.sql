SELECT zone_type, (min(lower_edge) FILTER (breaches))::DOUBLE AS recommended_cap
FROM (
    SELECT zone_type, lower_edge, count(*) >= 30 AND 4 * count(*) FILTER (cancelled) > count(*) AS breaches
    FROM rides
    GROUP BY ALL
)
GROUP BY ALL
