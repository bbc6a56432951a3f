SELECT CASE WHEN msg_offset >= first_late THEN 2 ELSE 1 END AS export_number, topic, msg_partition,
       min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset, count(*) AS record_count,
       CAST(coalesce(sum(octet_length(msg_key)), 0) AS BIGINT) AS key_bytes,
       CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes,
       count(*) - count(msg_value) AS null_values
FROM (
    SELECT *, min(msg_offset) FILTER (epoch_us(kafka_timestamp) >= epoch_us(TIMESTAMP '2026-04-27'))
              OVER (PARTITION BY topic, msg_partition) AS first_late
    FROM broker_records
)
GROUP BY ALL
