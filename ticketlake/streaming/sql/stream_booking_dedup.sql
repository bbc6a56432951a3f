SELECT booking_id, user_name, movie, city, seats, price, amount AS total_amount, booking_timestamp, ingested_at
FROM clean_bookings
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY ingested_at, msg_partition, msg_offset) = 1
