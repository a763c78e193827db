SELECT *, date_trunc('month', order_ts)::DATE AS month
FROM current_orders LEFT JOIN order_values USING (order_key)
WHERE order_status = 'CLOSED'
