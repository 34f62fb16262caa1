SELECT table_name, column_name, raw_value, count(*) AS occurrences FROM strict_offenders GROUP BY ALL
