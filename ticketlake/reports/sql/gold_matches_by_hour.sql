SELECT hour(sold_at)::INTEGER AS match_hour,
       count(*) AS total_matches,
       sum(amount)::BIGINT AS total_revenue,
       mean_to_cents(amount) AS avg_revenue_per_match
FROM clean_matches
GROUP BY match_hour
