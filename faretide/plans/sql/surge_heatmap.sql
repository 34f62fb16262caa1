PIVOT (
    SELECT
        zone_type,
        printf('h%02d', hour_of_day) AS hour_name,
        avg(surge_multiplier)::DECIMAL(38, 10)::DECIMAL(38, 2)::DOUBLE AS avg_surge
    FROM rides
    GROUP BY ALL
)
ON hour_name IN (
    'h00', 'h01', 'h02', 'h03', 'h04', 'h05', 'h06', 'h07', 'h08', 'h09', 'h10', 'h11',
    'h12', 'h13', 'h14', 'h15', 'h16', 'h17', 'h18', 'h19', 'h20', 'h21', 'h22', 'h23'
)
USING max(avg_surge)
