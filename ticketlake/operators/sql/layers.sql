-- Bytes as text. Each byte that belongs to no valid UTF-8 sequence becomes U+FFFD.
record_texts AS (
    SELECT decode(unhex(CASE WHEN msg_key IS NOT NULL THEN texts[1] END)) AS msg_key,
           decode(unhex(CASE WHEN msg_value IS NOT NULL THEN texts[2] END)) AS msg_value,
           topic, msg_partition, msg_offset, kafka_timestamp
    FROM (
        SELECT *, list_transform([hex(msg_key), hex(msg_value)], lambda bytes: coalesce(array_to_string(list_transform(
            regexp_extract_all(bytes, '(?:[0-7].)+|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB]|ED[89]|E[1-9A-CEF][89AB]).[89AB].'
                                      || '|(?:F0[9AB]|F[1-3][89AB]|F48).[89AB].[89AB].|..'),
            lambda part: CASE WHEN length(part) = 2 AND part >= '80' THEN 'EFBFBD' ELSE part END), ''), '')) AS texts
        FROM broker_records
    )
)

-- The messages of all feeds, on the broker and in landing.
feed_messages AS (
    SELECT 'broker' AS stage, feed, record_texts.*
    FROM record_texts
    JOIN (VALUES ('movies', 'bookings'), ('events', 'events'), ('ipl2026', 'matches')) feeds(topic, feed) USING (topic)
    UNION ALL BY NAME SELECT 'landed' AS stage, 'bookings' AS feed, * FROM landed_bookings
    UNION ALL BY NAME SELECT 'landed' AS stage, 'events' AS feed, * FROM landed_events
    UNION ALL BY NAME SELECT 'landed' AS stage, 'matches' AS feed, * FROM landed_matches
)

-- The object that a payload starts with, in standard JSON: double quotes, and no trailing text.
payload_objects AS (
    SELECT msg_value,
           list_filter(list_transform(list_filter(range(1, len(tokens) + 1), lambda i: tokens[i] = '}'),
                                      lambda i: array_to_string(tokens[:i], '')),
                       lambda prefix: json_valid(prefix))[1] AS object
    FROM (
        SELECT msg_value, list_transform(
            regexp_extract_all(msg_value, $$(?s)"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|[^"'}]+|.$$),
            lambda token: CASE WHEN token LIKE $$'%'$$
                               THEN '"' || replace(replace(replace(token[2:-2], '\"', '"'), '"', '\"'), $$\'$$, $$'$$) || '"'
                               ELSE token END) AS tokens
        FROM (SELECT DISTINCT msg_value FROM feed_messages WHERE regexp_matches(msg_value, '^\s*\{'))
    )
)

-- The last value of every top-level field of a payload.
payload_fields AS (
    SELECT msg_value, field.key AS field_name, field.type AS value_type, field.value ->> '$' AS value_text
    FROM payload_objects, json_each(object) AS field
    QUALIFY row_number() OVER (PARTITION BY msg_value, field.key ORDER BY field.id DESC) = 1
)

-- Messages with a map of all their fields as text and one of those that are 32-bit integers.
parsed_messages AS (
    SELECT *, TRY_CAST(trim(texts['timestamp'], ' ') || CASE
                  WHEN regexp_full_match(texts['timestamp'], ' *\d{4}-\d\d-\d\d *') THEN 'T00:00:00Z'
                  WHEN regexp_full_match(texts['timestamp'], ' *\d{4}-\d\d-\d\d[T ][\d:.]+ *') THEN 'Z'
                  WHEN regexp_full_match(texts['timestamp'], ' *\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+) *') THEN ''
              END AS TIMESTAMPTZ) AS event_time
    FROM feed_messages
    LEFT JOIN (
        SELECT msg_value,
               map_from_entries(list((field_name, value_text))) AS texts,
               map_from_entries(list((field_name, TRY_CAST(value_text AS INTEGER)))
                                FILTER (value_type IN ('BIGINT', 'UBIGINT'))) AS integers
        FROM payload_fields GROUP BY msg_value
    ) USING (msg_value)
)

parsed_bookings AS (
    SELECT stage, msg_key, topic, msg_partition, msg_offset, kafka_timestamp,
           texts['booking_id'] AS booking_id, texts['user'] AS user_name, texts['movie'] AS movie, texts['city'] AS city,
           integers['seats'] AS seats, integers['price'] AS price, event_time AS booking_timestamp
    FROM parsed_messages WHERE feed = 'bookings'
)

parsed_events AS (
    SELECT stage, msg_key, topic, msg_partition, msg_offset, kafka_timestamp,
           texts['event_id'] AS event_id, texts['event_type'] AS event_type, texts['artist'] AS artist,
           texts['location'] AS location_name,
           integers['tickets'] AS tickets, integers['price'] AS price, event_time AS event_timestamp
    FROM parsed_messages WHERE feed = 'events'
)

parsed_matches AS (
    SELECT stage, msg_key, topic, msg_partition, msg_offset, kafka_timestamp,
           texts['match_id'] AS match_id, texts['team1'] AS team1, texts['team2'] AS team2, texts['stadium'] AS stadium,
           integers['tickets_sold'] AS tickets_sold, integers['price'] AS price, event_time AS match_timestamp
    FROM parsed_messages WHERE feed = 'matches'
)

-- Valid, cleaned sales that are still on the broker or in landing.
arriving_bookings AS (
    SELECT * REPLACE (clean_name(user_name) AS user_name, clean_name(movie) AS movie, clean_name(city) AS city),
           CAST(seats AS BIGINT) * price AS amount, timezone('UTC', booking_timestamp) AS sold_at
    FROM parsed_bookings
    WHERE booking_id IS NOT NULL AND user_name IS NOT NULL AND movie IS NOT NULL AND seats > 0 AND price > 0
)

arriving_events AS (
    SELECT * REPLACE (clean_name(event_type) AS event_type, clean_name(artist) AS artist,
                      clean_name(location_name) AS location_name),
           CAST(tickets AS BIGINT) * price AS amount, timezone('UTC', event_timestamp) AS sold_at
    FROM parsed_events
    WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND artist IS NOT NULL AND location_name IS NOT NULL
      AND tickets > 0 AND price > 0
)

arriving_matches AS (
    SELECT * REPLACE (clean_name(team1) AS team1, clean_name(team2) AS team2, clean_name(stadium) AS stadium),
           CAST(tickets_sold AS BIGINT) * price AS amount, timezone('UTC', match_timestamp) AS sold_at
    FROM parsed_matches
    WHERE match_id IS NOT NULL AND team1 IS NOT NULL AND team2 IS NOT NULL AND stadium IS NOT NULL
      AND tickets_sold > 0 AND price > 0
)

-- Valid, cleaned sales in bronze.
clean_bookings AS (
    SELECT * REPLACE (clean_name(user_name) AS user_name, clean_name(movie) AS movie, clean_name(city) AS city),
           CAST(seats AS BIGINT) * price AS amount, timezone('UTC', booking_timestamp) AS sold_at
    FROM bronze_bookings
    WHERE booking_id IS NOT NULL AND user_name IS NOT NULL AND movie IS NOT NULL AND seats > 0 AND price > 0
)

clean_events AS (
    SELECT * REPLACE (clean_name(event_type) AS event_type, clean_name(artist) AS artist,
                      clean_name(location_name) AS location_name),
           CAST(tickets AS BIGINT) * price AS amount, timezone('UTC', event_timestamp) AS sold_at
    FROM bronze_events
    WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND artist IS NOT NULL AND location_name IS NOT NULL
      AND tickets > 0 AND price > 0
)

clean_matches AS (
    SELECT * REPLACE (clean_name(team1) AS team1, clean_name(team2) AS team2, clean_name(stadium) AS stadium),
           CAST(tickets_sold AS BIGINT) * price AS amount, timezone('UTC', match_timestamp) AS sold_at
    FROM bronze_matches
    WHERE match_id IS NOT NULL AND team1 IS NOT NULL AND team2 IS NOT NULL AND stadium IS NOT NULL
      AND tickets_sold > 0 AND price > 0
)

-- All bronze rows, uncleaned, under names common to the feeds. The third name is the place.
pooled_bronze AS (
    SELECT *, CAST(quantity AS BIGINT) * price AS amount,
           name1 IS NOT NULL AND name2 IS NOT NULL AND (place IS NOT NULL OR feed = 'bookings') AS has_names,
           coalesce(record_id IS NOT NULL AND has_names AND quantity > 0 AND price > 0, false) AS is_valid
    FROM (
        SELECT 'bookings' AS feed, msg_key, topic, msg_partition, msg_offset, kafka_timestamp, ingested_at,
               booking_id AS record_id, user_name AS name1, movie AS name2, city AS place,
               seats AS quantity, price, booking_timestamp AS event_time
        FROM bronze_bookings
        UNION ALL
        SELECT 'events', msg_key, topic, msg_partition, msg_offset, kafka_timestamp, ingested_at,
               event_id, event_type, artist, location_name, tickets, price, event_timestamp
        FROM bronze_events
        UNION ALL
        SELECT 'matches', msg_key, topic, msg_partition, msg_offset, kafka_timestamp, ingested_at,
               match_id, team1, team2, stadium, tickets_sold, price, match_timestamp
        FROM bronze_matches
    )
)
