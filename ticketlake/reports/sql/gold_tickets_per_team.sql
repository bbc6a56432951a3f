SELECT team1,
       sum(tickets_sold)::BIGINT AS total_tickets_sold,
       count(*) AS total_matches,
       mean_to_cents(tickets_sold) AS avg_tickets_per_match
FROM clean_matches
GROUP BY team1
