SELECT
    surge_band,
    100 * revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share_pct,
    100 * revenue / nullif(max(revenue) OVER (), 0) AS revenue_index,
    100 * cancel_rate / nullif(max(cancel_rate) OVER (), 0) AS cancellation_index
FROM (
    SELECT band_of_five AS surge_band, coalesce(sum(paid), 0) AS revenue, avg(cancelled::INTEGER) AS cancel_rate
    FROM rides
    GROUP BY ALL
)
