SELECT
    column_name,
    q1::DOUBLE AS q1,
    q3::DOUBLE AS q3,
    (q3 - q1)::DOUBLE AS iqr,
    if(column_name = 'driver_eta_min' AND low < 0, 0, low)::DOUBLE AS lower_bound,
    high::DOUBLE AS upper_bound
FROM unnest(['distance_km', 'final_fare', 'driver_eta_min']) AS fenced_columns (column_name)
LEFT JOIN fences USING (column_name)
