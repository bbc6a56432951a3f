SELECT topic, msg_partition, msg_offset + 1 AS gap_start, next_offset - 1 AS gap_end,
       next_offset - msg_offset - 1 AS missing_offsets
FROM (
    SELECT *, lead(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS next_offset
    FROM (
        SELECT topic, msg_partition, msg_offset FROM broker_records
        UNION SELECT topic, msg_partition, msg_offset FROM landed_bookings
        UNION SELECT topic, msg_partition, msg_offset FROM landed_events
        UNION SELECT topic, msg_partition, msg_offset FROM landed_matches
        UNION SELECT topic, msg_partition, msg_offset FROM pooled_bronze
    )
)
WHERE next_offset > msg_offset + 1
