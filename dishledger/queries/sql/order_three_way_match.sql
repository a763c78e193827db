SELECT
    order_key, order_status, order_value, coalesce(delivered, 0) AS deliveries,
    CASE
        WHEN order_status IS NULL THEN 'no_order'
        WHEN order_status != 'CLOSED' AND (order_value IS NOT NULL OR deliveries > 0) THEN 'not_closed_but_active'
        WHEN order_status != 'CLOSED' THEN 'not_closed'
        WHEN order_value IS NULL THEN 'unpaid'
        WHEN deliveries = 0 THEN 'undelivered'
        WHEN deliveries > 1 THEN 'several_deliveries'
        ELSE 'matched'
    END AS finding
FROM current_orders
FULL JOIN order_values USING (order_key)
FULL JOIN (SELECT order_key, count(*) AS delivered FROM current_deliveries GROUP BY order_key) USING (order_key)
