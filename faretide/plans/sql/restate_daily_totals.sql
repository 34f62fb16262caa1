SELECT
    request_timestamp::DATE AS request_date,
    zone_id,
    count(*) FILTER (change_type IS NULL) AS rides_before,
    count(change_type) AS rides_after,
    sum(if(change_type IS NULL AND ride_status = 'Completed', final_fare, 0))::DOUBLE AS revenue_before,
    sum(if(change_type IS NOT NULL AND ride_status = 'Completed', final_fare, 0))::DOUBLE AS revenue_after
FROM (FROM clean UNION ALL BY NAME FROM merged)
GROUP BY 1, 2
HAVING rides_before <> rides_after OR revenue_before <> revenue_after
