SELECT match_id, stadium, match_timestamp,
       coalesce(sum(seats) FILTER (booking.sold_at < game.sold_at), 0)::BIGINT AS seats_before,
       coalesce(sum(seats) FILTER (booking.sold_at >= game.sold_at), 0)::BIGINT AS seats_after
FROM (SELECT DISTINCT match_id, stadium, match_timestamp, sold_at FROM clean_matches WHERE sold_at IS NOT NULL) AS game
LEFT JOIN clean_bookings AS booking
       ON nullif(city, '') = stadium
      AND booking.sold_at >= game.sold_at - INTERVAL 3 HOUR AND booking.sold_at < game.sold_at + INTERVAL 3 HOUR
GROUP BY match_id, stadium, match_timestamp
