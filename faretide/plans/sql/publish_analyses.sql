SELECT 'surge_by_zone_type' AS report, count(DISTINCT [zone_type]) AS row_count FROM rides
UNION ALL SELECT 'current_surge', count(DISTINCT [zone_type]) FROM rides
UNION ALL SELECT 'surge_by_hour', count(DISTINCT (hour_of_day, zone_type)) FROM rides
UNION ALL SELECT 'dsr_by_day_type', count(DISTINCT (hour_of_day, day_type)) FROM rides
UNION ALL SELECT 'surge_by_city', count(DISTINCT [city]) FROM rides
UNION ALL SELECT 'cancel_rate_by_band', count(DISTINCT band_of_five) FROM rides
UNION ALL SELECT 'revenue_lift', count(DISTINCT [zone_type]) FROM rides WHERE completed AND surge_multiplier > 0
UNION ALL SELECT 'churn_risk_riders', count(*)
    FROM (SELECT 1 FROM rides WHERE surge_cancel GROUP BY rider_id HAVING count(*) > 1)
UNION ALL SELECT 'churn_risk_share', 1
UNION ALL SELECT 'cancel_reasons', count(DISTINCT [cancel_reason])
    FROM rides WHERE ride_status IN ('Cancelled_By_Rider', 'No_Driver_Found')
UNION ALL SELECT 'supply_response', count(DISTINCT [zone_type])
    FROM rides SEMI JOIN snapshots USING (zone_id, hour_start)
UNION ALL SELECT 'zone_scorecard', count(DISTINCT [zone_type]) FROM rides WHERE completed OR cancelled
UNION ALL SELECT 'ride_surge_deviation', count(*) FROM rides
UNION ALL SELECT 'zone_band_evidence', count(DISTINCT (zone_type, band_of_six)) FROM rides
