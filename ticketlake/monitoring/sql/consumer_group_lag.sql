SELECT consumer_group, topic, msg_partition, committed_offset AS current_offset, committed_at AS last_commit_at,
       max(msg_offset) + 1 AS log_end_offset, max(msg_offset) + 1 - committed_offset AS offset_lag,
       count(*) FILTER (msg_offset >= committed_offset) AS unread_records
FROM (
    FROM consumer_commits
    QUALIFY row_number() OVER (PARTITION BY consumer_group, topic, msg_partition
                               ORDER BY committed_at DESC, committed_offset DESC) = 1
) LEFT JOIN broker_records USING (topic, msg_partition)
GROUP BY consumer_group, topic, msg_partition, committed_offset, committed_at
