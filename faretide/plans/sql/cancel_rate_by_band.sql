SELECT
    band_of_five AS surge_band,
    count(*) AS total_rides,
    avg(100 * cancelled::INTEGER)::DECIMAL(38, 10)::DECIMAL(38, 1)::DOUBLE AS cancel_rate_pct
FROM rides
GROUP BY ALL
