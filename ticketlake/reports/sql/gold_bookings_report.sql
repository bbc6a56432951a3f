WITH totals AS (
    SELECT 'revenue_per_movie' AS gold_table, 20 AS shown, movie AS group_key, -sum(amount) AS position,
           sum(amount) AS measure, count(*) AS total_bookings
    FROM clean_bookings GROUP BY movie
    UNION ALL SELECT 'revenue_per_city', 10, city, -sum(amount), sum(amount), count(*) FROM clean_bookings GROUP BY city
    UNION ALL SELECT 'seats_per_movie', 20, movie, -sum(seats), sum(seats), count(*) FROM clean_bookings GROUP BY movie
    UNION ALL
    SELECT 'bookings_by_hour', 24, hour(sold_at)::VARCHAR, hour(sold_at), count(*), count(*)
    FROM clean_bookings GROUP BY hour(sold_at)
)
SELECT gold_table,
       (row_number() OVER (PARTITION BY gold_table ORDER BY position NULLS FIRST, group_key NULLS FIRST))::INTEGER
           AS row_rank,
       group_key, measure::BIGINT AS measure, total_bookings
FROM totals
QUALIFY row_rank <= shown
