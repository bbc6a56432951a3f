SELECT artist,
       sum(amount)::BIGINT AS total_revenue,
       count(*) AS total_events,
       mean_to_cents(price) AS avg_ticket_price,
       sum(tickets)::BIGINT AS total_tickets_sold
FROM clean_events
GROUP BY artist
