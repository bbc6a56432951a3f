SELECT movie, count(*) AS gross_bookings, sum(amount)::BIGINT AS gross_revenue,
       count(*) FILTER (is_last) AS net_bookings, coalesce(sum(amount) FILTER (is_last), 0)::BIGINT AS net_revenue
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY booking_id ORDER BY kafka_timestamp DESC, msg_partition DESC, msg_offset DESC, ingested_at DESC
    ) = 1 AS is_last
    FROM clean_bookings
)
GROUP BY movie
