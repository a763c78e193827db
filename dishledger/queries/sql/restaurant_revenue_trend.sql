WITH busy_days AS (
    SELECT restaurant_id, order_ts::DATE AS day, count(*) AS placed, sum(order_value) AS earned
    FROM closed_orders GROUP BY ALL
), all_days AS (
    SELECT restaurant_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM busy_days GROUP BY restaurant_id
)
SELECT
    restaurant_id, day,
    coalesce(placed, 0) AS orders,
    coalesce(earned, 0)::DECIMAL(29, 5) AS revenue,
    coalesce(sum(earned) OVER seven_days, 0)::DECIMAL(29, 5) AS revenue_7d,
    coalesce(sum(earned) OVER month_to_date, 0)::DECIMAL(29, 5) AS revenue_mtd
FROM all_days LEFT JOIN busy_days USING (restaurant_id, day)
WINDOW
    seven_days AS (PARTITION BY restaurant_id ORDER BY day ROWS 6 PRECEDING),
    month_to_date AS (PARTITION BY restaurant_id, date_trunc('month', day) ORDER BY day)
