SELECT feed, timezone('UTC', kafka_timestamp)::DATE AS sent_date, count(*) AS messages,
       list(latency ORDER BY latency)[(50 * count(*) + 99) // 100] AS p50_micros,
       list(latency ORDER BY latency)[(95 * count(*) + 99) // 100] AS p95_micros,
       max(latency) AS max_micros
FROM (
    SELECT feed, kafka_timestamp, epoch_us(min(ingested_at)) - epoch_us(kafka_timestamp) AS latency
    FROM pooled_bronze
    GROUP BY feed, msg_partition, msg_offset, kafka_timestamp
)
GROUP BY feed, sent_date
