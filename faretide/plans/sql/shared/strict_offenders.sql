-- One row for each value that a strict load refuses.
strict_offenders AS (
    UNPIVOT (
        SELECT
            origin AS table_name,
            if(duration_min IS NULL, raw.duration_min, NULL) AS duration_min,
            if(open_requests_zone IS NULL, raw.open_requests_zone, NULL) AS open_requests_zone,
            if(dsr IS NULL, raw.dsr, NULL) AS dsr,
            if(base_fare IS NULL, raw.base_fare, NULL) AS base_fare,
            if(
                request_timestamp IS NULL AND raw.request_timestamp SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d',
                raw.request_timestamp,
                NULL
            ) AS request_timestamp
        FROM parsed
    ) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE raw_value
)
