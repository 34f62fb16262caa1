-- The delivered lines split into fields and judged, and the records of the files without a bad one.
delivered_lines AS (
    SELECT
        *,
        [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') WHEN field <> '' THEN field END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM (SELECT 'rides' AS source, * FROM ride_csv_lines UNION ALL SELECT 'supply', * FROM supply_csv_lines)
),
judged_lines AS (
    SELECT
        *,
        try_strptime(
            regexp_extract(fields[2], '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$').regexp_replace('^0000', ''),
            '%Y-%m-%d %H:%M:%S'
        ) AS read_time,
        [try_cast(regexp_extract(field, '^ *[+-]?[0-9]+ *$') AS INTEGER) FOR field IN fields[3:5]] AS read_counts,
        CASE
            WHEN line_no = 1 THEN NULL
            WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
                OR len(fields) <> if(source = 'rides', 23, 5) THEN 'bad_fields_or_quotes'
            WHEN source = 'rides' THEN NULL
            WHEN fields[2] IS NOT NULL AND read_time IS NULL THEN 'bad_snapshot_time'
            WHEN fields[3] IS NOT NULL AND read_counts[1] IS NULL THEN 'bad_drivers_online'
            WHEN fields[4] IS NOT NULL AND read_counts[2] IS NULL THEN 'bad_drivers_on_trip'
            WHEN fields[5] IS NOT NULL AND read_counts[3] IS NULL THEN 'bad_drivers_idle'
        END AS problem
    FROM delivered_lines
),
loaded_records AS (
    FROM judged_lines WHERE line_no <> 1 QUALIFY count(problem) OVER (PARTITION BY source, file_name) = 0
)
