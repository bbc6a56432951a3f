SELECT msg_partition, msg_offset, booking_id, movie, price, usual_price,
       CASE WHEN price > usual_price THEN 'high' ELSE 'low' END AS alert
FROM arriving_bookings
JOIN (
    SELECT movie, list(price ORDER BY price)[(count(*) + 1) // 2] AS usual_price FROM clean_bookings GROUP BY movie
) USING (movie)
WHERE stage = 'landed' AND (price > 2 * usual_price::BIGINT OR 2 * price::BIGINT < usual_price)
