WITH appearances AS (
    SELECT team1 AS team, team2 AS opponent, true AS at_home, amount FROM clean_matches
    UNION ALL SELECT team2, team1, false, amount FROM clean_matches
), best AS (
    SELECT team, opponent AS best_opponent, sum(amount)::BIGINT AS best_opponent_revenue
    FROM appearances
    GROUP BY team, opponent
    QUALIFY row_number() OVER (PARTITION BY team ORDER BY sum(amount) DESC, opponent) = 1
)
SELECT team, count(*) FILTER (at_home) AS home_matches, count(*) FILTER (NOT at_home) AS away_matches,
       coalesce(sum(amount) FILTER (at_home), 0)::BIGINT AS home_revenue,
       coalesce(sum(amount) FILTER (NOT at_home), 0)::BIGINT AS away_revenue,
       best_opponent, best_opponent_revenue
FROM appearances JOIN best USING (team)
GROUP BY ALL
