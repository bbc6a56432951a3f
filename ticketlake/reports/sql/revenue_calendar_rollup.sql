WITH sales AS (
    SELECT feed, quantity, amount, timezone('UTC', event_time) AS sold_at FROM pooled_bronze WHERE is_valid
), graded AS (
    SELECT *, 'day' AS grain, year(sold_at) AS y, month(sold_at) AS m, day(sold_at) AS d FROM sales WHERE y IS NOT NULL
    UNION ALL SELECT *, 'month', year(sold_at), month(sold_at), NULL FROM sales WHERE sold_at IS NOT NULL
    UNION ALL SELECT *, 'year', year(sold_at), NULL, NULL FROM sales WHERE sold_at IS NOT NULL
    UNION ALL SELECT *, 'undated', NULL, NULL, NULL FROM sales WHERE sold_at IS NULL
    UNION ALL SELECT *, 'all', NULL, NULL, NULL FROM sales
)
SELECT feed, grain, y::INTEGER AS sale_year, m::INTEGER AS sale_month, d::INTEGER AS sale_day,
       count(*) AS total_rows, sum(quantity)::BIGINT AS total_quantity, sum(amount)::BIGINT AS total_revenue
FROM graded
GROUP BY ALL
