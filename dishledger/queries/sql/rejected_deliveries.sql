SELECT read_ts, delivery_id, order_key AS order_id, courier_id, reason FROM judged_deliveries WHERE reason IS NOT NULL
