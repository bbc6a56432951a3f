SELECT feed, msg_partition,
       CASE WHEN expected IS NULL THEN 'unknown' WHEN msg_key IS NULL THEN 'missing'
            WHEN msg_key = expected THEN 'ok' ELSE 'mismatch' END AS verdict,
       count(*) AS row_count, min(msg_offset) AS first_offset
FROM (
    SELECT *, CASE feed WHEN 'bookings' THEN name2 WHEN 'events' THEN name1 ELSE name1 || '_vs_' || name2 END AS expected
    FROM pooled_bronze
)
GROUP BY ALL
