WITH active AS (
    SELECT DISTINCT clean_name(user_name) AS name, TRUE AS is_active
    FROM (SELECT user_name, kafka_timestamp FROM bronze_bookings
          UNION ALL SELECT user_name, kafka_timestamp FROM parsed_bookings WHERE stage = 'landed')
    WHERE epoch_us(kafka_timestamp) >= epoch_us(TIMESTAMP '2026-03-01')
), stored AS (
    SELECT 'bronze' AS layer, kafka_timestamp, user_name, clean_name(user_name) AS name, NULL AS amount
    FROM bronze_bookings
    UNION ALL SELECT 'silver', kafka_timestamp, user_name, user_name, amount FROM clean_bookings
)
SELECT layer, make_timestamp(epoch_us(kafka_timestamp))::DATE AS sent_date, count(*) AS row_count,
       count(*) FILTER (user_name = '[erased]' OR name NOT IN ('', '[erased]') AND is_active IS NULL) AS erased_rows,
       count(DISTINCT name) FILTER (name NOT IN ('', '[erased]') AND is_active) AS remaining_users,
       TRY_CAST(sum(amount) AS BIGINT) AS total_revenue
FROM stored LEFT JOIN active USING (name)
GROUP BY ALL
