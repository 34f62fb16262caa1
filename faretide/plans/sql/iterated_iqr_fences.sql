-- What remains after a pass is always a stretch of the sorted values, from `head` to `tail`.
WITH RECURSIVE passes (column_name, pass_no, values_in, lower_bound, upper_bound, values_removed, head, tail) AS (
    SELECT DISTINCT column_name, 0::BIGINT, 0::BIGINT, 0::DOUBLE, 0::DOUBLE, 1::BIGINT, 0, last_place FROM sorted_values
    UNION ALL
    SELECT
        column_name,
        pass_no + 1,
        count(*),
        low,
        high,
        count(*) FILTER (value NOT BETWEEN low AND high),
        min(place) FILTER (value >= low),
        max(place) FILTER (value <= high)
    FROM (
        SELECT
            column_name,
            pass_no,
            place,
            value,
            sum(value * greatest(0, 1 - abs(place - head - 0.25 * (tail - head)))) OVER remaining AS q1,
            sum(value * greatest(0, 1 - abs(place - head - 0.75 * (tail - head)))) OVER remaining AS q3,
            greatest(2.5 * q1 - 1.5 * q3, if(column_name = 'driver_eta_min', 0, NULL)) AS low,
            2.5 * q3 - 1.5 * q1 AS high
        FROM passes JOIN sorted_values USING (column_name)
        WHERE values_removed > 0 AND place BETWEEN head AND tail
        WINDOW remaining AS (PARTITION BY column_name)
    )
    GROUP BY column_name, pass_no, low, high
)
SELECT * EXCLUDE (head, tail) FROM passes WHERE pass_no > 0
