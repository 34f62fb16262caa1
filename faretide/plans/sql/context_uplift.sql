SELECT *, exposed_surge - baseline_surge AS uplift
FROM (
    SELECT
        'weather' AS factor,
        avg(surge_multiplier) FILTER (weather_flag = 'Clear') AS baseline_surge,
        avg(surge_multiplier) FILTER (weather_flag = 'Rain') AS exposed_surge
    FROM rides
    UNION ALL
    SELECT
        'event',
        avg(surge_multiplier) FILTER (event_flag = 'None'),
        avg(surge_multiplier) FILTER (event_flag = 'Event')
    FROM rides
)
