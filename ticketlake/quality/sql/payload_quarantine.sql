SELECT feed, msg_partition, msg_offset, kafka_timestamp, msg_value,
       CASE WHEN msg_value IS NULL OR regexp_full_match(msg_value, '[ \t\r\n]*') THEN 'empty'
            WHEN coalesce(texts[id], texts[name1], texts[name2], texts[place]) IS NULL
                 AND coalesce(integers[quantity], integers['price']) IS NULL THEN 'unreadable'
            WHEN texts[id] IS NULL THEN 'missing_id'
            WHEN texts[name1] IS NULL OR texts[name2] IS NULL OR (texts[place] IS NULL AND place <> 'city')
                THEN 'missing_name'
            WHEN coalesce(integers[quantity], 0) <= 0 THEN 'bad_quantity'
            WHEN coalesce(integers['price'], 0) <= 0 THEN 'bad_price'
       END AS reason
FROM parsed_messages
JOIN (VALUES ('bookings', 'booking_id', 'user', 'movie', 'city', 'seats'),
             ('events', 'event_id', 'event_type', 'artist', 'location', 'tickets'),
             ('matches', 'match_id', 'team1', 'team2', 'stadium', 'tickets_sold')
     ) AS fields(feed, id, name1, name2, place, quantity) USING (feed)
WHERE stage = 'landed' AND reason IS NOT NULL
