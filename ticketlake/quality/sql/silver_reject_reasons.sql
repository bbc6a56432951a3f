SELECT feed, timezone('UTC', kafka_timestamp)::DATE AS sent_date, count(*) AS bronze_rows,
       count(*) FILTER (record_id IS NULL) AS null_id,
       count(*) FILTER (NOT has_names) AS null_name,
       count(*) FILTER (coalesce(quantity, 0) <= 0) AS bad_quantity,
       count(*) FILTER (coalesce(price, 0) <= 0) AS bad_price,
       count(*) FILTER (is_valid) AS silver_rows,
       count(*) FILTER (is_valid AND event_time IS NULL) AS kept_without_time
FROM pooled_bronze
GROUP BY ALL
