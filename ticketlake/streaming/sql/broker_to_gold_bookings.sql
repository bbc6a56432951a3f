WITH sales AS (FROM arriving_bookings WHERE stage = 'broker')
SELECT 'revenue_per_movie' AS gold_table, movie AS group_key, count(*) AS total_rows,
       sum(amount)::BIGINT AS total_revenue, sum(seats)::BIGINT AS total_quantity,
       mean_to_cents(price) AS average
FROM sales GROUP BY ALL
UNION ALL
SELECT 'revenue_per_city', city, count(*), sum(amount)::BIGINT, NULL, mean_to_cents(amount)
FROM sales GROUP BY ALL
UNION ALL
SELECT 'seats_per_movie', movie, count(*), NULL, sum(seats)::BIGINT, mean_to_cents(seats)
FROM sales GROUP BY ALL
UNION ALL
SELECT 'bookings_by_hour', hour(sold_at)::VARCHAR, count(*), sum(amount)::BIGINT, NULL, mean_to_cents(amount)
FROM sales GROUP BY ALL
