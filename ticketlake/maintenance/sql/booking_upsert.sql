SELECT booking_id, user_name, movie, city, seats, price, amount AS total_amount, booking_timestamp, kafka_timestamp,
       stage AS origin
FROM (SELECT *, 'bronze' AS stage FROM clean_bookings UNION ALL BY NAME FROM arriving_bookings WHERE stage = 'landed')
QUALIFY row_number() OVER (
    PARTITION BY booking_id
    ORDER BY kafka_timestamp DESC, msg_partition DESC, msg_offset DESC, stage = 'landed' DESC, ingested_at DESC
) = 1
