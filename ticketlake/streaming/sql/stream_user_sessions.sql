WITH pauses AS (
    SELECT *, epoch_us(sold_at) - lag(epoch_us(sold_at)) OVER (PARTITION BY user_name ORDER BY sold_at) AS pause
    FROM clean_bookings
    WHERE sold_at IS NOT NULL
), numbered AS (
    SELECT *, sum(CASE WHEN pause > 1800000000 THEN 1 ELSE 0 END) OVER (PARTITION BY user_name ORDER BY sold_at) AS sitting
    FROM pauses
)
SELECT user_name, min(booking_timestamp) AS session_start, max(booking_timestamp) AS session_end,
       count(*) AS total_bookings, sum(amount)::BIGINT AS total_amount
FROM numbered
GROUP BY user_name, sitting
