SELECT topic, msg_partition, msg_offset,
       CASE topic WHEN 'movies' THEN 'MOVIE BOOKING' WHEN 'ipl2026' THEN 'IPL MATCH' WHEN 'events' THEN 'EVENT BOOKING'
                  ELSE 'UNKNOWN TOPIC' END AS route,
       coalesce(json_valid(try(decode(msg_value))), false) AS parsed_ok
FROM broker_records
