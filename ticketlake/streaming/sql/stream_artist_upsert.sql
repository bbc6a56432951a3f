SELECT artist, location_name, count(*) AS total_events, sum(tickets)::BIGINT AS total_tickets_sold,
       sum(amount)::BIGINT AS total_revenue, mean_to_cents(price) AS avg_ticket_price,
       max(event_timestamp) AS last_event
FROM clean_events
GROUP BY artist, location_name
