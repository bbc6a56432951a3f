SELECT stadium, (row_number() OVER (PARTITION BY stadium ORDER BY tickets_sold))::INTEGER AS record_number,
       match_id, tickets_sold, previous_record, ingested_at
FROM (
    SELECT *, max(tickets_sold) OVER (PARTITION BY stadium ORDER BY ingested_at, msg_partition, msg_offset
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_record
    FROM clean_matches
)
WHERE previous_record IS NULL OR tickets_sold > previous_record
