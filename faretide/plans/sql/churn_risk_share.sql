SELECT
    count(*) FILTER (surge_cancels > 1) AS at_risk_riders,
    (100 * at_risk_riders / nullif(count(rider_id), 0))::DECIMAL(38, 10)::DECIMAL(38, 2)::DOUBLE AS pct_of_all_riders
FROM (SELECT rider_id, count(*) FILTER (surge_cancel) AS surge_cancels FROM rides GROUP BY ALL)
