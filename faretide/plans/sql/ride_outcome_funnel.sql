SELECT
    band_of_five AS surge_band,
    ride_status,
    count(*) AS rides,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY band_of_five) AS pct_of_requests
FROM rides
GROUP BY band_of_five, ride_status
