SELECT
    ride_id,
    try_cast(regexp_extract(raw.distance_km, '^[0-9]+(\.[0-9]+)?$') AS DECIMAL(18, 6))::DOUBLE AS recorded_km,
    distance_km::DOUBLE AS distance_km
FROM staged
