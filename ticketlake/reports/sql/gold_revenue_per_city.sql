SELECT city,
       sum(amount)::BIGINT AS total_revenue,
       count(*) AS total_bookings,
       mean_to_cents(amount) AS avg_booking_value
FROM clean_bookings
GROUP BY city
