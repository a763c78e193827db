SELECT
    restaurant_id, restaurant_name, order_ts::DATE AS settlement_date,
    sum(count)::BIGINT AS orders_count,
    sum(total_sum)::DECIMAL(14, 2) AS orders_total_sum,
    sum(bonus_payment)::DECIMAL(14, 2) AS orders_bonus_payment_sum,
    sum(bonus_grant)::DECIMAL(14, 2) AS orders_bonus_granted_sum,
    (sum(total_sum) * 0.25)::DECIMAL(14, 2) AS order_processing_fee,
    (sum(total_sum) * 0.75 - sum(bonus_payment))::DECIMAL(14, 2) AS restaurant_reward_sum
FROM fact_product_sales JOIN dim_orders USING (order_key) JOIN dim_restaurants USING (restaurant_id)
WHERE order_status = 'CLOSED'
GROUP BY ALL
