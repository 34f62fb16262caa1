SELECT rider_id, count(*) AS surge_cancels FROM rides WHERE surge_cancel GROUP BY ALL HAVING surge_cancels > 1
