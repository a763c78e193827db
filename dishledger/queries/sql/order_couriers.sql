SELECT order_key, order_status, max_by(courier_id, (read_ts, first_seq)) AS courier_id
FROM dim_orders LEFT JOIN (SELECT * FROM judged_deliveries WHERE reason IS NULL) USING (order_key)
GROUP BY order_key, order_status
