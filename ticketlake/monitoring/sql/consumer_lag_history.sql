SELECT consumer_group, topic, timezone('UTC', committed_at)::DATE AS commit_date,
       count(*) AS commits, max(behind) AS max_lag, avg(behind) AS avg_lag
FROM (
    SELECT made.*, greatest(coalesce(max(msg_offset) + 1 - committed_offset, 0), 0) AS behind
    FROM consumer_commits AS made
    LEFT JOIN broker_records AS sent
           ON sent.topic = made.topic AND sent.msg_partition = made.msg_partition AND kafka_timestamp <= committed_at
    GROUP BY consumer_group, made.topic, made.msg_partition, committed_offset, committed_at
)
GROUP BY ALL
