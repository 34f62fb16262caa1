WITH active AS (
    SELECT
        rider_id,
        date_trunc('week', request_date)::DATE AS week_start,
        ['0', '1', '2+'][least(count(*) FILTER (surge_cancel), 2) + 1] AS cohort
    FROM rides
    WHERE rider_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    this_week.week_start,
    this_week.cohort,
    count(*) AS riders,
    count(next_week.rider_id) AS returned,
    100 * returned / riders AS return_pct
FROM active this_week
LEFT JOIN active next_week
    ON next_week.rider_id = this_week.rider_id AND next_week.week_start = this_week.week_start + 7
WHERE this_week.week_start < (SELECT max(week_start) FROM active)
GROUP BY 1, 2
