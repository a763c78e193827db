SELECT order_key, seq AS last_seq, order_status, order_ts, restaurant_id, user_id, versions
FROM current_orders
JOIN (
    SELECT object_id AS order_key, count(*) AS versions FROM document_records WHERE collection = 'orders' GROUP BY ALL
) USING (order_key)
