WITH weekly AS (
    SELECT *, date_trunc('week', order_ts)::DATE AS week, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM closed_orders
), sizes AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weekly GROUP BY cohort_week
)
SELECT
    cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, cohort_size,
    count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention,
    count(*) AS orders, coalesce(sum(order_value), 0)::DECIMAL(29, 5) AS revenue
FROM weekly JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
