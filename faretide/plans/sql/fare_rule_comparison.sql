SELECT
    zone_type,
    surge_band,
    count(*) AS rides,
    count(*) FILTER (final_fare NOT BETWEEN low AND high) AS outside_fences,
    count(*) FILTER (final_fare NOT BETWEEN 10 AND 3000) AS outside_limits,
    sum(
        CASE
            WHEN final_fare BETWEEN low AND high THEN 0
            WHEN final_fare BETWEEN 10 AND 3000 AND ride_status = 'Completed' THEN final_fare
            ELSE 0
        END
    )::DOUBLE AS plausible_revenue_lost
FROM typed
JOIN six_bands ON surge_multiplier >= from_multiplier AND surge_multiplier < below_multiplier
JOIN fences ON column_name = 'final_fare'
WHERE final_fare IS NOT NULL AND request_timestamp IS NOT NULL
GROUP BY ALL
