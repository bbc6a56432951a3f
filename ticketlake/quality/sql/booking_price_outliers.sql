SELECT booking_id, movie, price, q1_price, q3_price
FROM clean_bookings
JOIN (
    SELECT movie, list(price ORDER BY price)[(count(*) + 3) // 4] AS q1_price,
           list(price ORDER BY price)[(3 * count(*) + 3) // 4] AS q3_price
    FROM clean_bookings GROUP BY movie
) USING (movie)
WHERE greatest(q1_price - price, price - q3_price) > 3 * (q3_price - q1_price)::BIGINT
