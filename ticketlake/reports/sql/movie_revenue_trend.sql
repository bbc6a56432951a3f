WITH daily AS (
    SELECT movie, sold_at::DATE AS booking_date, sum(amount)::BIGINT AS revenue
    FROM clean_bookings WHERE sold_at IS NOT NULL GROUP BY ALL
)
SELECT movie, this.booking_date, this.revenue AS day_revenue,
       (sum(past.revenue) FILTER (this.booking_date - past.booking_date < 7))::BIGINT AS week_revenue,
       sum(past.revenue)::BIGINT AS revenue_to_date,
       this.revenue - coalesce(max(past.revenue) FILTER (this.booking_date - past.booking_date = 1), 0) AS day_change
FROM daily AS this JOIN daily AS past USING (movie)
WHERE past.booking_date <= this.booking_date
GROUP BY movie, this.booking_date, this.revenue
