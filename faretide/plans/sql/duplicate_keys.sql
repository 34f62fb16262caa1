SELECT ride_id, count(*) AS count, count(DISTINCT raw) AS versions FROM staged GROUP BY ALL HAVING max(copy_no) > 1
