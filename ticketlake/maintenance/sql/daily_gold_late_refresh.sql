SELECT booking_date, movie, count(*) AS total_bookings, sum(amount)::BIGINT AS total_revenue,
       max(max(ingested_at)) OVER (PARTITION BY booking_date) >= TIMESTAMPTZ '2026-03-23 00:00:00+00' AS refreshed
FROM (SELECT *, sold_at::DATE AS booking_date FROM clean_bookings)
GROUP BY booking_date, movie
