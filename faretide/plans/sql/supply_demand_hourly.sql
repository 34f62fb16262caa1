SELECT hour(hour_start) AS hour_of_day, avg(drivers) AS avg_drivers_online, avg(requests) AS avg_requests
FROM panel
GROUP BY ALL
