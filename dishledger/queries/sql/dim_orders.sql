SELECT first_seq AS id, object_id AS order_key, order_status, restaurant_id, user_id, order_ts
FROM order_queue
WHERE NOT waits
