SELECT
    zone_type,
    if(observed_at >= request_timestamp - INTERVAL 120 MINUTE, flag, NULL) AS reported_weather,
    count(*) AS rides,
    avg(surge_multiplier) AS avg_surge,
    count(*) FILTER (weather_flag = 'Rain') AS rides_in_rain
FROM rides
ASOF LEFT JOIN (
    SELECT city, observed_at, max(weather_flag) AS flag FROM weather_reports WHERE weather_flag IS NOT NULL GROUP BY ALL
) reports ON rides.city = reports.city AND request_timestamp - INTERVAL 30 MINUTE >= observed_at
GROUP BY ALL
