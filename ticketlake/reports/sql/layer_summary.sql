SELECT 'landing' AS table_name, 'landing' AS layer, count(*) AS row_count, 6 AS column_count FROM landed_bookings
UNION ALL SELECT 'bronze', 'bronze', count(*), 13 FROM bronze_bookings
UNION ALL SELECT 'silver', 'silver', count(*), 15 FROM clean_bookings
UNION ALL SELECT 'revenue_per_movie', 'gold', count(*), 6 FROM (SELECT DISTINCT movie FROM clean_bookings)
UNION ALL SELECT 'revenue_per_city', 'gold', count(*), 5 FROM (SELECT DISTINCT city FROM clean_bookings)
UNION ALL SELECT 'seats_per_movie', 'gold', count(*), 5 FROM (SELECT DISTINCT movie FROM clean_bookings)
UNION ALL SELECT 'bookings_by_hour', 'gold', count(*), 5 FROM (SELECT DISTINCT hour(sold_at) FROM clean_bookings)
