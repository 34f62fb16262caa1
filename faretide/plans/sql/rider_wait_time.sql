SELECT
    coalesce(band_of_five, 'all') AS surge_band,
    count(driver_eta_min) AS rides_with_eta,
    avg(driver_eta_min) AS avg_wait_min
FROM rides
GROUP BY ROLLUP (band_of_five)
