SELECT timezone('UTC', date_trunc('hour', sold_at)) AS window_start, movie,
       count(*) AS total_bookings, sum(seats)::BIGINT AS total_seats, sum(amount)::BIGINT AS total_revenue
FROM clean_bookings
WHERE sold_at IS NOT NULL
GROUP BY ALL
