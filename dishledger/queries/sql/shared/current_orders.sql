SELECT object_id AS order_key, seq, order_status, order_ts, restaurant_id, user_id
FROM current_documents
WHERE collection = 'orders' AND is_valid
