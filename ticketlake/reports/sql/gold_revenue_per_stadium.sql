SELECT stadium,
       sum(amount)::BIGINT AS total_revenue,
       count(*) AS total_matches,
       mean_to_cents(amount) AS avg_match_revenue,
       sum(tickets_sold)::BIGINT AS total_tickets_sold
FROM clean_matches
GROUP BY stadium
