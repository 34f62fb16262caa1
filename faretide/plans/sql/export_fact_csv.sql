SELECT
    request_date,
    count(*) AS rides,
    sum(final_fare)::DOUBLE AS total_fare,
    min(request_timestamp) AS first_request,
    max(request_timestamp) AS last_request,
    count(*) - count(payment_mode) AS null_payment,
    count(*) FILTER (payment_mode = '') AS empty_payment,
    sum(coalesce(length(cancel_reason), 0))::BIGINT AS reason_chars
FROM rides
GROUP BY ALL
