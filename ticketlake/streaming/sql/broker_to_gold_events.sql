WITH sales AS (FROM arriving_events WHERE stage = 'broker')
SELECT 'revenue_per_artist' AS gold_table, artist AS group_key, count(*) AS total_rows,
       sum(amount)::BIGINT AS total_revenue, sum(tickets)::BIGINT AS total_quantity,
       mean_to_cents(price) AS average
FROM sales GROUP BY ALL
UNION ALL
SELECT 'revenue_per_event_type', event_type, count(*), sum(amount)::BIGINT, sum(tickets)::BIGINT, mean_to_cents(amount)
FROM sales GROUP BY ALL
UNION ALL
SELECT 'tickets_per_location', location_name, count(*), sum(amount)::BIGINT, sum(tickets)::BIGINT, mean_to_cents(tickets)
FROM sales GROUP BY ALL
UNION ALL
SELECT 'events_by_hour', hour(sold_at)::VARCHAR, count(*), sum(amount)::BIGINT, NULL, mean_to_cents(amount)
FROM sales GROUP BY ALL
