SELECT
    column_name,
    count(*) - count(nullif(value, '')) AS missing,
    count(DISTINCT value) AS n_distinct,
    min(try_cast(regexp_extract(value, '^[0-9]+(\.[0-9]+)?$') AS DOUBLE)) AS min_value,
    max(try_cast(regexp_extract(value, '^[0-9]+(\.[0-9]+)?$') AS DOUBLE)) AS max_value
FROM stg_rides_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
GROUP BY column_name
