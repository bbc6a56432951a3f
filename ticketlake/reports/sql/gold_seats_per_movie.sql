SELECT movie,
       sum(seats)::BIGINT AS total_seats_sold,
       count(*) AS total_bookings,
       mean_to_cents(seats) AS avg_seats_per_booking
FROM clean_bookings
GROUP BY movie
