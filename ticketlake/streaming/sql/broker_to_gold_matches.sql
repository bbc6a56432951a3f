WITH sales AS (FROM arriving_matches WHERE stage = 'broker')
SELECT 'revenue_per_team' AS gold_table, team1 AS group_key, count(*) AS total_rows,
       sum(amount)::BIGINT AS total_revenue, sum(tickets_sold)::BIGINT AS total_quantity,
       mean_to_cents(price) AS average
FROM sales GROUP BY ALL
UNION ALL
SELECT 'revenue_per_stadium', stadium, count(*), sum(amount)::BIGINT, sum(tickets_sold)::BIGINT, mean_to_cents(amount)
FROM sales GROUP BY ALL
UNION ALL
SELECT 'tickets_per_team', team1, count(*), NULL, sum(tickets_sold)::BIGINT, mean_to_cents(tickets_sold)
FROM sales GROUP BY ALL
UNION ALL
SELECT 'matches_by_hour', hour(sold_at)::VARCHAR, count(*), sum(amount)::BIGINT, NULL, mean_to_cents(amount)
FROM sales GROUP BY ALL
