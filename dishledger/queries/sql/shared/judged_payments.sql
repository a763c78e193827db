SELECT
    event_id, order_key, cost,
    CASE
        WHEN bad_field IS NOT NULL THEN 'malformed'
        WHEN order_key NOT IN (SELECT order_key FROM dim_orders) THEN 'unknown_order'
        WHEN event_id IN (SELECT event_id FROM payment_lines ANTI JOIN dim_products USING (product_id))
            THEN 'unknown_product'
        WHEN negative_lines > 0 THEN 'negative'
    END AS reason
FROM loyalty_events
WHERE is_payment AND event_id IN (SELECT id FROM stg_events)
