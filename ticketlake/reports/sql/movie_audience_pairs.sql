WITH seen AS (
    SELECT *, count(*) OVER (PARTITION BY movie) AS audience
    FROM (SELECT DISTINCT user_name, movie FROM clean_bookings WHERE user_name <> '' AND movie <> '')
)
SELECT a.movie AS movie_a, b.movie AS movie_b, count(*) AS shared_users,
       count(*) / (a.audience + b.audience - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT user_name) FROM seen) / (a.audience * b.audience) AS lift
FROM seen AS a JOIN seen AS b ON a.user_name = b.user_name AND a.movie < b.movie
GROUP BY a.movie, b.movie, a.audience, b.audience
HAVING count(*) >= 2
