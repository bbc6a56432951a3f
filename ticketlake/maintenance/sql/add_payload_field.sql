WITH sales AS (
    SELECT movie, channel, amount, kafka_timestamp
    FROM arriving_bookings
    JOIN (
        SELECT DISTINCT stage, msg_partition, msg_offset, texts['channel'] AS channel
        FROM parsed_messages WHERE feed = 'bookings'
    ) USING (stage, msg_partition, msg_offset)
    WHERE stage = 'landed'
)
SELECT movie, channel, count(*) - count(amount) AS bookings_before, count(amount) AS total_bookings,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_revenue
FROM (
    SELECT movie, channel, amount FROM sales
    UNION ALL
    SELECT movie, CASE WHEN epoch_us(kafka_timestamp) >= epoch_us(TIMESTAMP '2026-04-09') THEN channel END, NULL FROM sales
)
GROUP BY ALL
