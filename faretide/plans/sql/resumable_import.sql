SELECT
    source,
    file_name,
    count(*) FILTER (line_no <> 1) AS records,
    count(problem) AS bad_records,
    min(line_no) FILTER (problem IS NOT NULL) AS first_bad_line,
    if(bad_records > 0, 'refused', 'loaded') AS status,
    if(bad_records > 0, 0, records) AS loaded_rows
FROM judged_lines
GROUP BY source, file_name
