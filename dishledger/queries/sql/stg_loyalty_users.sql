SELECT id, min_by(order_user_id, read_ts) AS order_user_id
FROM loyalty_users
WHERE loyalty_users.order_user_id IS NOT NULL
GROUP BY id
