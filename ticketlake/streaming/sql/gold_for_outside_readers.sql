WITH sales AS (
    SELECT 'bookings' AS feed, ingested_at, amount,
           unnest(['revenue_per_movie', 'revenue_per_city', 'seats_per_movie', 'bookings_by_hour']) AS gold_table,
           unnest([movie, city, movie, CAST(hour(sold_at) AS VARCHAR)]) AS group_key
    FROM clean_bookings
    UNION ALL
    SELECT 'events', ingested_at, amount,
           unnest(['revenue_per_artist', 'revenue_per_event_type', 'tickets_per_location', 'events_by_hour']),
           unnest([artist, event_type, location_name, CAST(hour(sold_at) AS VARCHAR)])
    FROM clean_events
    UNION ALL
    SELECT 'matches', ingested_at, amount,
           unnest(['revenue_per_team', 'revenue_per_stadium', 'tickets_per_team', 'matches_by_hour']),
           unnest([team1, stadium, team1, CAST(hour(sold_at) AS VARCHAR)])
    FROM clean_matches
),
months AS (SELECT DISTINCT feed, CAST(date_trunc('month', ingested_at) AS DATE) AS batch_month FROM sales),
groups AS (
    SELECT feed, gold_table, batch_month, group_key, count(*) AS sales, sum(amount) AS revenue
    FROM sales JOIN months USING (feed)
    WHERE CAST(date_trunc('month', ingested_at) AS DATE) <= batch_month
    GROUP BY ALL
)
SELECT feed, gold_table, batch_month, count(*) AS group_count, CAST(sum(sales) AS BIGINT) AS total_rows,
       CAST(sum(revenue) FILTER (gold_table NOT IN ('seats_per_movie', 'tickets_per_team')) AS BIGINT) AS total_revenue,
       first(group_key ORDER BY sales DESC, group_key NULLS FIRST) AS top_key
FROM groups
GROUP BY ALL
