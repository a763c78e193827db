WITH named (link, kind, key) AS (
    SELECT 'order_user', 'users', user_id FROM current_orders
    UNION ALL SELECT 'order_restaurant', 'restaurants', restaurant_id FROM current_orders
    UNION ALL SELECT 'payment_order', 'orders', order_key FROM valid_events WHERE is_payment
    UNION ALL SELECT 'payment_account', 'accounts', account_id::VARCHAR FROM valid_events WHERE is_payment
    UNION ALL SELECT 'line_product', 'products', product_id FROM valid_events JOIN payment_lines USING (event_id)
    UNION ALL SELECT 'event_rank', 'ranks', rank_id::VARCHAR FROM valid_events WHERE is_rank
    UNION ALL SELECT 'delivery_order', 'orders', order_key FROM current_deliveries
    UNION ALL SELECT 'delivery_courier', 'couriers', courier_id FROM current_deliveries
), known (kind, key) AS (
    SELECT collection, object_id FROM current_documents WHERE is_valid
    UNION SELECT 'accounts', id::VARCHAR FROM loyalty_users
    UNION SELECT 'ranks', id::VARCHAR FROM loyalty_ranks
    UNION SELECT 'couriers', courier_id FROM courier_records GROUP BY courier_id HAVING max_by(bad_field IS NULL, seq)
    UNION
    SELECT 'products', product_id
    FROM current_documents JOIN menu_items USING (seq) WHERE collection = 'restaurants' AND is_valid AND is_valid_item
)
SELECT link, key AS missing_key, count(*) AS referring_rows
FROM named ANTI JOIN known USING (kind, key)
GROUP BY ALL
