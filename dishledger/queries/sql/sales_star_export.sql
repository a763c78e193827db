SELECT
    order_key, product_id, product_name, order_status, order_ts, order_ts::DATE AS order_day,
    restaurant_id, restaurant_name, user_id, user_name, count, total_sum, bonus_payment, bonus_grant
FROM fact_product_sales
JOIN dim_orders USING (order_key)
JOIN dim_restaurants USING (restaurant_id)
JOIN dim_users USING (user_id)
JOIN (SELECT product_id, product_name FROM dim_products) USING (product_id)
