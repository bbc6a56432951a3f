SELECT week_start, (row_number() OVER (ORDER BY week_start))::INTEGER AS batch_number,
       input_rows, kept_rows, batch_revenue, (sum(kept_rows) OVER (ORDER BY week_start))::BIGINT AS silver_rows
FROM (
    SELECT date_trunc('week', timezone('UTC', ingested_at))::DATE AS week_start, count(*) AS input_rows,
           count(*) FILTER (is_valid) AS kept_rows, coalesce(sum(amount) FILTER (is_valid), 0)::BIGINT AS batch_revenue
    FROM pooled_bronze
    WHERE feed = 'matches'
    GROUP BY week_start
)
