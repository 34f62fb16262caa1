SELECT
    rider_id,
    qualified_at,
    count(*) FILTER (shielded) AS shielded_requests,
    count(*) FILTER (shielded AND surge_cancel) AS shielded_surge_cancels,
    coalesce(sum(paid - 1.3 * flat_fare) FILTER (shielded), 0) AS shield_cost
FROM (
    SELECT *, request_timestamp > qualified_at AND surge_multiplier > 1.3 AS shielded
    FROM rides
    JOIN (
        SELECT rider_id, list_sort(list(request_timestamp))[50] AS qualified_at FROM rides WHERE completed GROUP BY ALL
    ) USING (rider_id)
    WHERE qualified_at IS NOT NULL
)
GROUP BY ALL
