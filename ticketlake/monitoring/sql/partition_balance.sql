SELECT topic, msg_partition, record_count, value_bytes,
       record_count / sum(record_count) OVER (PARTITION BY topic) AS topic_share,
       null_keys, distinct_keys, msg_key AS hot_key, coalesce(key_records, 0) AS hot_key_records
FROM (
    SELECT topic, msg_partition, count(*) AS record_count,
           coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
           count(*) - count(msg_key) AS null_keys, count(DISTINCT msg_key) AS distinct_keys
    FROM broker_records GROUP BY ALL
) LEFT JOIN (
    SELECT topic, msg_partition, count(*) AS key_records, min(msg_offset) AS msg_offset
    FROM broker_records
    WHERE msg_key IS NOT NULL
    GROUP BY topic, msg_partition, msg_key
    QUALIFY row_number() OVER (PARTITION BY topic, msg_partition ORDER BY count(*) DESC, msg_key) = 1
) USING (topic, msg_partition)
LEFT JOIN record_texts USING (topic, msg_partition, msg_offset)
