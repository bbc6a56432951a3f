SELECT place, sale_date, event_rows, match_rows, event_tickets, match_tickets
FROM (
    SELECT location_name AS place, sold_at::DATE AS sale_date,
           count(*) AS event_rows, sum(tickets)::BIGINT AS event_tickets
    FROM clean_events GROUP BY ALL
) JOIN (
    SELECT stadium AS place, sold_at::DATE AS sale_date,
           count(*) AS match_rows, sum(tickets_sold)::BIGINT AS match_tickets
    FROM clean_matches GROUP BY ALL
) USING (place, sale_date)
WHERE place <> ''
