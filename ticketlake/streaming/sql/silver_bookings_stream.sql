SELECT booking_id, user_name, movie, city, seats, price, amount AS total_amount, booking_timestamp,
       year(sold_at)::INTEGER AS booking_year, month(sold_at)::INTEGER AS booking_month,
       day(sold_at)::INTEGER AS booking_day, hour(sold_at)::INTEGER AS booking_hour,
       kafka_timestamp, ingested_at AS bronze_ingested_at
FROM clean_bookings
