SELECT location_name,
       sum(tickets)::BIGINT AS total_tickets_sold,
       count(*) AS total_events,
       mean_to_cents(tickets) AS avg_tickets_per_event,
       sum(amount)::BIGINT AS total_revenue
FROM clean_events
GROUP BY location_name
