SELECT city, (row_number() OVER (PARTITION BY city ORDER BY sum(amount) DESC, movie))::INTEGER AS row_rank, movie,
       sum(amount)::BIGINT AS total_revenue, sum(amount) / sum(sum(amount)) OVER (PARTITION BY city) AS city_share
FROM clean_bookings
WHERE city IS NOT NULL
GROUP BY city, movie
QUALIFY row_rank <= 3
