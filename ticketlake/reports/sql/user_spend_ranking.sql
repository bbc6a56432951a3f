SELECT *, rank() OVER (ORDER BY total_spend DESC) AS spend_rank,
       sum(total_spend) OVER (ORDER BY total_spend DESC) / sum(total_spend) OVER () AS cumulative_share
FROM (
    SELECT user_name, count(*) AS total_bookings, count(DISTINCT movie) AS distinct_movies,
           sum(amount)::BIGINT AS total_spend, max(booking_timestamp) AS last_booking
    FROM clean_bookings
    GROUP BY user_name
)
