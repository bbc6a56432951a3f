SELECT event_id, event_type, artist, location_name, tickets, price, amount AS total_revenue, event_timestamp,
       year(sold_at)::INTEGER AS event_year, month(sold_at)::INTEGER AS event_month,
       day(sold_at)::INTEGER AS event_day, hour(sold_at)::INTEGER AS event_hour,
       kafka_timestamp, ingested_at AS bronze_ingested_at
FROM clean_events
