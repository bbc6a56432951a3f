WITH cells AS (
    SELECT feed, unnest(range(1, 8)) AS position,
           unnest([record_id, name1, name2, place, quantity::VARCHAR, price::VARCHAR, epoch_us(event_time)::VARCHAR])
               AS content,
           unnest([length(record_id), length(name1), length(name2), length(place), quantity, price,
                   epoch_us(event_time)]) AS measure
    FROM pooled_bronze
), headings AS (
    SELECT feed, unnest(range(1, 8)) AS position, unnest(string_split(names, ' ')) AS column_name
    FROM (VALUES ('bookings', 'booking_id user_name movie city seats price booking_timestamp'),
                 ('events', 'event_id event_type artist location_name tickets price event_timestamp'),
                 ('matches', 'match_id team1 team2 stadium tickets_sold price match_timestamp')) AS feeds(feed, names)
)
SELECT feed, column_name, count(cells.position) AS row_count, count(cells.position) - count(content) AS null_count,
       count(DISTINCT content) AS distinct_count, min(measure) AS min_measure, max(measure) AS max_measure
FROM headings LEFT JOIN cells USING (feed, position)
GROUP BY feed, column_name
