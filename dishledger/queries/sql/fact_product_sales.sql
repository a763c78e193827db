SELECT order_key, product_id, quantity AS count, price, product_cost AS total_sum, bonus_payment, bonus_grant
FROM judged_payments JOIN payment_lines USING (event_id)
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY order_key, product_id ORDER BY event_id DESC, line_no DESC) = 1
