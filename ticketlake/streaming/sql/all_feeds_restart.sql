WITH received AS (
    SELECT feed, count(msg_offset) AS records
    FROM (VALUES ('movies', 'bookings'), ('events', 'events'), ('ipl2026', 'matches')) feeds(topic, feed)
    LEFT JOIN broker_records USING (topic)
    GROUP BY feed
), kept AS (
    SELECT 'bookings' AS feed, count(*) AS sales, sum(amount) AS revenue FROM arriving_bookings WHERE stage = 'broker'
    UNION ALL SELECT 'events', count(*), sum(amount) FROM arriving_events WHERE stage = 'broker'
    UNION ALL SELECT 'matches', count(*), sum(amount) FROM arriving_matches WHERE stage = 'broker'
)
SELECT feed, unnest(['landing', 'bronze']) AS layer, records AS row_count, NULL::BIGINT AS total_revenue FROM received
UNION ALL
SELECT feed, unnest(['silver', 'gold']), sales, coalesce(revenue, 0)::BIGINT FROM kept
