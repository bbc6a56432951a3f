SELECT movie,
       sum(amount)::BIGINT AS total_revenue,
       count(*) AS total_bookings,
       mean_to_cents(price) AS avg_ticket_price,
       sum(seats)::BIGINT AS total_seats_sold
FROM clean_bookings
GROUP BY movie
