SELECT feed, silent_from, silent_until, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds,
       count(DISTINCT (msg_partition, msg_offset)) AS burst_messages
FROM (
    SELECT feed, lag(kafka_timestamp) OVER (PARTITION BY feed ORDER BY kafka_timestamp) AS silent_from,
           kafka_timestamp AS silent_until
    FROM pooled_bronze
    QUALIFY epoch_us(silent_until) - epoch_us(silent_from) > 7200000000
) JOIN pooled_bronze USING (feed)
WHERE kafka_timestamp >= silent_until AND kafka_timestamp < silent_until + INTERVAL 60 SECOND
GROUP BY feed, silent_from, silent_until
