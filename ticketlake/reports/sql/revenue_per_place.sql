SELECT place,
       coalesce(sum(amount) FILTER (feed = 'bookings'), 0)::BIGINT AS booking_revenue,
       coalesce(sum(amount) FILTER (feed = 'events'), 0)::BIGINT AS event_revenue,
       coalesce(sum(amount) FILTER (feed = 'matches'), 0)::BIGINT AS match_revenue,
       sum(amount)::BIGINT AS total_revenue,
       sum(amount) / sum(sum(amount)) OVER () AS revenue_share
FROM (SELECT feed, amount, clean_name(place) AS place FROM pooled_bronze WHERE is_valid)
GROUP BY place
