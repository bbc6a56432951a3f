SELECT topic, msg_partition, landed_offset, coalesce(highest, -1) AS bronze_offset,
       landed_offset - coalesce(highest, -1) AS offset_lag
FROM (
    SELECT topic, msg_partition, max(msg_offset) AS landed_offset
    FROM (FROM landed_bookings UNION ALL FROM landed_events UNION ALL FROM landed_matches)
    GROUP BY ALL
) LEFT JOIN (
    SELECT topic, msg_partition, max(msg_offset) AS highest FROM pooled_bronze GROUP BY ALL
) USING (topic, msg_partition)
