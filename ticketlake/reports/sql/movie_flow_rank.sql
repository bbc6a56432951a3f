WITH RECURSIVE steps AS (
    SELECT movie AS target,
           lag(movie) OVER (PARTITION BY user_name ORDER BY kafka_timestamp, msg_partition, msg_offset, ingested_at)
               AS source
    FROM (SELECT DISTINCT * FROM clean_bookings)
), links AS MATERIALIZED (
    SELECT source, target, count(*) AS weight, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM steps WHERE source <> target GROUP BY source, target
), movies AS MATERIALIZED (
    SELECT movie, count(*) OVER () AS n FROM (SELECT DISTINCT movie FROM clean_bookings)
), transfers AS MATERIALIZED (
    SELECT giver.movie AS source, taker.movie AS target, giver.n,
           CASE WHEN giver.movie IN (SELECT source FROM links) THEN coalesce(share, 0) ELSE 1 / giver.n END AS share
    FROM movies AS giver
    JOIN movies AS taker USING (n)
    LEFT JOIN links ON source = giver.movie AND target = taker.movie
), scores AS (
    SELECT 0 AS iteration, movie, 1 / n AS score FROM movies
    UNION ALL
    SELECT iteration + 1, target, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN transfers ON source = movie
    WHERE iteration < 20
    GROUP BY iteration, target, n
)
SELECT movie, coalesce((SELECT sum(weight) FROM links WHERE target = movie), 0)::BIGINT AS inflow, score
FROM scores
WHERE iteration = 20
