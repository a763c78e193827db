SELECT order_key, sum(product_cost)::DECIMAL(29, 5) AS order_value FROM current_lines GROUP BY order_key
