WITH bands AS (
    SELECT feed,
           CASE WHEN delay IS NULL THEN 'no_time' WHEN delay < 0 THEN 'ahead' WHEN delay <= 60000000 THEN 'minute'
                WHEN delay <= 3600000000 THEN 'hour' WHEN delay <= 86400000000 THEN 'day'
                WHEN delay <= 604800000000 THEN 'week' ELSE 'older' END AS band,
           count(*) AS row_count, count(delay) AS timed, min(delay) AS shortest
    FROM (SELECT feed, epoch_us(kafka_timestamp) - epoch_us(event_time) AS delay FROM pooled_bronze)
    GROUP BY ALL
)
SELECT feed, band, row_count,
       CASE WHEN band <> 'no_time'
            THEN sum(timed) OVER (PARTITION BY feed ORDER BY shortest) / sum(timed) OVER (PARTITION BY feed)
       END AS covered_share
FROM bands
