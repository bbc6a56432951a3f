SELECT timezone('UTC', quarter - to_minutes(minutes_back)) AS window_start, event_type,
       count(*) AS total_events, sum(tickets)::BIGINT AS total_tickets, sum(amount)::BIGINT AS total_revenue
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, timezone('UTC', kafka_timestamp)) AS quarter,
           unnest([0, 15, 30, 45]) AS minutes_back
    FROM arriving_events
    WHERE stage = 'broker'
)
GROUP BY ALL
