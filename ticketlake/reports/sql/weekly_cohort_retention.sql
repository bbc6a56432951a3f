WITH visits AS (
    SELECT user_name, date_trunc('week', sold_at)::DATE AS visit_week FROM clean_bookings WHERE sold_at IS NOT NULL
), members AS (
    SELECT user_name, min(visit_week) AS cohort_week, count(*) OVER (PARTITION BY min(visit_week)) AS cohort_users
    FROM visits GROUP BY user_name
)
SELECT cohort_week, ((visit_week - cohort_week) // 7)::INTEGER AS weeks_later,
       count(DISTINCT user_name) AS active_users, cohort_users, count(DISTINCT user_name) / cohort_users AS retention
FROM visits JOIN members USING (user_name)
GROUP BY cohort_week, weeks_later, cohort_users
