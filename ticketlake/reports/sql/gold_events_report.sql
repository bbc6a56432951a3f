WITH totals AS (
    SELECT 'revenue_per_artist' AS gold_table, 20 AS shown, artist AS group_key, -sum(amount) AS position,
           sum(amount) AS measure, count(*) AS total_events
    FROM clean_events GROUP BY artist
    UNION ALL
    SELECT 'revenue_per_event_type', 20, event_type, -sum(amount), sum(amount), count(*)
    FROM clean_events GROUP BY event_type
    UNION ALL
    SELECT 'tickets_per_location', 10, location_name, -sum(tickets), sum(tickets), count(*)
    FROM clean_events GROUP BY location_name
    UNION ALL
    SELECT 'events_by_hour', 24, hour(sold_at)::VARCHAR, hour(sold_at), count(*), count(*)
    FROM clean_events GROUP BY hour(sold_at)
)
SELECT gold_table,
       (row_number() OVER (PARTITION BY gold_table ORDER BY position NULLS FIRST, group_key))::INTEGER AS row_rank,
       group_key, measure::BIGINT AS measure, total_events
FROM totals
QUALIFY row_rank <= shown
