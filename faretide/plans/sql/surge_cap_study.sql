SELECT
    types.zone_type,
    total_rides,
    (SELECT count(*) FROM zones_dim WHERE zones_dim.zone_type IS NOT DISTINCT FROM types.zone_type) AS zones,
    current_avg_surge,
    cancel_rate_pct,
    pct_lift,
    avg_drivers_online,
    top_revenue_band,
    cap_low::DOUBLE AS cap_low,
    cap_high::DOUBLE AS cap_high
FROM (
    SELECT
        zone_type,
        sum(total_rides)::BIGINT AS total_rides,
        first(surge_band ORDER BY revenue_in_band DESC, lower_edge) FILTER (revenue_in_band IS NOT NULL)
            AS top_revenue_band
    FROM band_evidence JOIN six_bands USING (surge_band)
    GROUP BY zone_type
) types
LEFT JOIN scorecard ON scorecard.zone_type IS NOT DISTINCT FROM types.zone_type
LEFT JOIN lift ON lift.zone_type IS NOT DISTINCT FROM types.zone_type
LEFT JOIN supply_beside_surge ON supply_beside_surge.zone_type IS NOT DISTINCT FROM types.zone_type
LEFT JOIN caps ON caps.zone_type = types.zone_type
