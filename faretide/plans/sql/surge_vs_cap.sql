SELECT
    zone_type,
    usual::DOUBLE AS current_avg_surge,
    cap_low::DOUBLE AS cap_low,
    cap_high::DOUBLE AS cap_high,
    (cap_low - usual)::DOUBLE AS headroom
FROM (SELECT zone_type, avg(surge_multiplier)::DECIMAL(38, 10)::DECIMAL(30, 2) AS usual FROM rides GROUP BY ALL)
LEFT JOIN caps USING (zone_type)
