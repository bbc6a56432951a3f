SELECT feed, field_name,
       CASE WHEN value_type = 'VARCHAR' THEN 'string' WHEN value_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(value_type) END AS json_type,
       count(*) AS messages, min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen,
       field_name IN ('price', 'timestamp') OR list_contains(
           CASE feed WHEN 'bookings' THEN ['booking_id', 'user', 'movie', 'city', 'seats']
                     WHEN 'events' THEN ['event_id', 'event_type', 'artist', 'location', 'tickets']
                     ELSE ['match_id', 'team1', 'team2', 'stadium', 'tickets_sold'] END, field_name) AS declared
FROM feed_messages JOIN payload_fields USING (msg_value)
WHERE stage = 'landed'
GROUP BY ALL
