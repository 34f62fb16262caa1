SELECT
    rider_id,
    count(*) AS surge_cancels,
    list_sort(list(cancelled_at))[2] AS at_risk_since,
    max(cancelled_at) AS last_cancel_at
FROM (
    SELECT rider_id, ride_id, min(request_timestamp) AS cancelled_at
    FROM staged
    WHERE ride_status = 'Cancelled_By_Rider' AND cancel_reason = 'High_Surge_Fare'
    GROUP BY ALL
)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
HAVING surge_cancels > 1
