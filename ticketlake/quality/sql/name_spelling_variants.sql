WITH names AS (
    SELECT unnest(['user_name', 'movie', 'city']) AS column_name, unnest([user_name, movie, city]) AS spelling
    FROM bronze_bookings
    UNION ALL
    SELECT unnest(['event_type', 'artist', 'location_name']), unnest([event_type, artist, location_name])
    FROM bronze_events
    UNION ALL
    SELECT unnest(['team1', 'team2', 'stadium']), unnest([team1, team2, stadium]) FROM bronze_matches
)
SELECT column_name, cleaned AS clean_name, count(*) AS spellings, sum(uses)::BIGINT AS row_count,
       first(spelling ORDER BY uses DESC, spelling) AS usual_spelling, max(uses) AS usual_rows
FROM (SELECT *, clean_name(spelling) AS cleaned, count(*) AS uses FROM names WHERE spelling IS NOT NULL GROUP BY ALL)
GROUP BY column_name, cleaned
HAVING count(*) > 1
