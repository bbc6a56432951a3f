SELECT hour(sold_at)::INTEGER AS booking_hour,
       count(*) AS total_bookings,
       sum(amount)::BIGINT AS total_revenue,
       mean_to_cents(amount) AS avg_revenue_per_booking
FROM clean_bookings
GROUP BY booking_hour
