SELECT cancel_reason, count(*) AS total_cancellations
FROM rides
WHERE ride_status = 'Cancelled_By_Rider' OR ride_status = 'No_Driver_Found'
GROUP BY ALL
