SELECT
    polled.*,
    CASE
        WHEN dim_orders.id IS NULL THEN 'unknown_order'
        WHEN dim_couriers.id IS NULL THEN 'unknown_courier'
        WHEN rate IS NULL OR rate NOT BETWEEN 1 AND 5 THEN 'bad_rate'
        WHEN tip_sum IS NULL THEN 'bad_tip'
        WHEN delivery_ts IS NULL THEN 'bad_time'
    END AS reason
FROM delivery_polls AS polled
LEFT JOIN dim_orders USING (order_key)
LEFT JOIN dim_couriers USING (courier_id)
