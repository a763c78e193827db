SELECT order_key, product_id, account_id, price, quantity, product_cost
FROM valid_events JOIN payment_lines USING (event_id)
QUALIFY row_number() OVER (PARTITION BY order_key, product_id ORDER BY event_id DESC, line_no DESC) = 1
