SELECT
    ['restaurant_month', 'restaurant', 'month', 'total'][grouping(restaurant_id, month) + 1] AS level,
    restaurant_id, month,
    count(*) AS settled_days,
    count(*) FILTER (restaurant_reward_sum < 0) AS negative_days,
    coalesce(sum(orders_total_sum), 0)::DECIMAL(24, 2) AS orders_total_sum,
    coalesce(sum(order_processing_fee), 0)::DECIMAL(24, 2) AS order_processing_fee,
    coalesce(sum(restaurant_reward_sum), 0)::DECIMAL(24, 2) AS restaurant_reward_sum
FROM (SELECT *, date_trunc('month', settlement_date)::DATE AS month FROM restaurant_settlement)
GROUP BY CUBE (restaurant_id, month)
