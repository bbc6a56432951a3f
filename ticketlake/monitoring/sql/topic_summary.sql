SELECT topic,
       CASE topic WHEN 'movies' THEN 'bookings' WHEN 'events' THEN 'events' WHEN 'ipl2026' THEN 'matches' END AS feed,
       count(DISTINCT msg_partition) AS partitions, count(*) AS record_count,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       min(kafka_timestamp) AS first_record_at, max(kafka_timestamp) AS last_record_at,
       max(in_same_minute) AS peak_minute_records
FROM (
    SELECT *, count(*) OVER (PARTITION BY topic, date_trunc('minute', timezone('UTC', kafka_timestamp))) AS in_same_minute
    FROM broker_records
)
GROUP BY topic
