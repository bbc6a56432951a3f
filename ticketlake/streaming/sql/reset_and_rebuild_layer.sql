SELECT msg_partition, count(*) AS row_count, count(DISTINCT msg_offset) AS distinct_offsets,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(event_id) AS rows_with_id
FROM parsed_events
WHERE stage = 'landed'
GROUP BY msg_partition
