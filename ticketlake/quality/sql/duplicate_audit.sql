SELECT feed, record_id, row_count, messages, versions,
       CASE WHEN versions > 1 THEN 'corrected' WHEN messages > 1 THEN 'resent' ELSE 'replayed' END AS kind,
       excess_revenue
FROM (
    SELECT feed, record_id, count(*) AS row_count, count(DISTINCT (msg_partition, msg_offset)) AS messages,
           count(DISTINCT (name1, name2, place, quantity, price, event_time)) AS versions,
           (sum(amount) - last(amount ORDER BY kafka_timestamp, msg_partition, msg_offset, ingested_at))::BIGINT
               AS excess_revenue
    FROM pooled_bronze
    WHERE is_valid
    GROUP BY feed, record_id
)
WHERE row_count > 1
