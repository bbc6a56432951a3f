SELECT event_type,
       sum(amount)::BIGINT AS total_revenue,
       count(*) AS total_events,
       mean_to_cents(amount) AS avg_event_revenue,
       sum(tickets)::BIGINT AS total_tickets_sold
FROM clean_events
GROUP BY event_type
