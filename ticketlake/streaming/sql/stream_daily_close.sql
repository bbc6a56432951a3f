SELECT sold_at::DATE AS booking_date, city,
       count(*) FILTER (NOT late) AS closed_bookings,
       coalesce(sum(amount) FILTER (NOT late), 0)::BIGINT AS closed_revenue,
       count(*) FILTER (late) AS late_bookings,
       coalesce(sum(amount) FILTER (late), 0)::BIGINT AS late_revenue
FROM (SELECT *, timezone('UTC', ingested_at) >= sold_at::DATE + INTERVAL 30 HOUR AS late FROM clean_bookings)
WHERE sold_at IS NOT NULL
GROUP BY ALL
