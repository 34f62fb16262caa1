-- The four reports behind the caps. Quotients are doubles here, so each is settled at ten places before rounding.
band_evidence AS (
    SELECT
        zone_type,
        band_of_six AS surge_band,
        count(*) AS total_rides,
        avg(100 * cancelled::INTEGER)::DECIMAL(38, 10)::DECIMAL(38, 1)::DOUBLE AS cancel_rate_pct,
        sum(paid)::DECIMAL(38, 0)::DOUBLE AS revenue_in_band
    FROM rides
    GROUP BY ALL
),
scorecard AS (
    SELECT
        zone_type,
        avg(surge_multiplier)::DECIMAL(38, 10)::DECIMAL(38, 2)::DOUBLE AS current_avg_surge,
        avg(100 * cancelled::INTEGER)::DECIMAL(38, 10)::DECIMAL(38, 1)::DOUBLE AS cancel_rate_pct,
        coalesce(fsum(final_fare - flat_fare), 0)::DECIMAL(38, 10)::DECIMAL(38, 0)::DOUBLE AS revenue_from_surge
    FROM rides
    WHERE completed OR cancelled
    GROUP BY ALL
),
lift AS (
    SELECT
        zone_type,
        sum(paid)::DECIMAL(38, 0)::DOUBLE AS actual_revenue,
        fsum(flat_fare)::DECIMAL(38, 10)::DECIMAL(38, 0)::DOUBLE AS flat_fare_revenue,
        (100 * sum(paid) / nullif(fsum(flat_fare), 0) - 100)::DECIMAL(38, 10)::DECIMAL(38, 1)::DOUBLE AS pct_lift
    FROM rides
    WHERE completed AND surge_multiplier > 0
    GROUP BY ALL
),
supply_beside_surge AS (
    SELECT
        zone_type,
        avg(surge_multiplier)::DECIMAL(38, 10)::DECIMAL(38, 2)::DOUBLE AS avg_surge,
        avg(drivers_online)::DECIMAL(38, 10)::DECIMAL(38, 0)::DOUBLE AS avg_drivers_online
    FROM rides JOIN snapshots USING (zone_id, hour_start)
    GROUP BY ALL
)
