SELECT match_id, team1, team2, stadium, tickets_sold, price, amount AS total_revenue, match_timestamp,
       year(sold_at)::INTEGER AS match_year, month(sold_at)::INTEGER AS match_month,
       day(sold_at)::INTEGER AS match_day, hour(sold_at)::INTEGER AS match_hour,
       kafka_timestamp, ingested_at AS bronze_ingested_at
FROM clean_matches
