SELECT hour(sold_at)::INTEGER AS event_hour,
       count(*) AS total_events,
       sum(amount)::BIGINT AS total_revenue,
       mean_to_cents(amount) AS avg_revenue_per_event
FROM clean_events
GROUP BY event_hour
