SELECT team1,
       sum(amount)::BIGINT AS total_revenue,
       count(*) AS total_matches,
       mean_to_cents(price) AS avg_ticket_price,
       sum(tickets_sold)::BIGINT AS total_tickets_sold
FROM clean_matches
GROUP BY team1
