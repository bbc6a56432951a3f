WITH totals AS (
    SELECT 'revenue_per_team' AS gold_table, 20 AS shown, team1 AS group_key, -sum(amount) AS position,
           sum(amount) AS measure, count(*) AS total_matches
    FROM clean_matches GROUP BY team1
    UNION ALL
    SELECT 'revenue_per_stadium', 20, stadium, -sum(amount), sum(amount), count(*) FROM clean_matches GROUP BY stadium
    UNION ALL
    SELECT 'tickets_per_team', 20, team1, -sum(tickets_sold), sum(tickets_sold), count(*)
    FROM clean_matches GROUP BY team1
    UNION ALL
    SELECT 'matches_by_hour', 24, hour(sold_at)::VARCHAR, hour(sold_at), count(*), count(*)
    FROM clean_matches GROUP BY hour(sold_at)
)
SELECT gold_table,
       (row_number() OVER (PARTITION BY gold_table ORDER BY position NULLS FIRST, group_key))::INTEGER AS row_rank,
       group_key, measure::BIGINT AS measure, total_matches
FROM totals
QUALIFY row_rank <= shown
