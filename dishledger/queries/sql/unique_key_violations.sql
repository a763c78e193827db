SELECT check_name, key_1, key_2, count(*) AS copies
FROM (
    SELECT 'product' AS check_name, product_id AS key_1, '' AS key_2
    FROM current_documents JOIN menu_items USING (seq) WHERE collection = 'restaurants' AND is_valid AND is_valid_item
    UNION ALL SELECT 'sale', order_key, product_id FROM valid_events JOIN payment_lines USING (event_id)
    UNION ALL SELECT 'courier', courier_id, strftime(read_ts, '%Y-%m-%d %H:%M:%S') FROM courier_records
    UNION ALL SELECT 'delivery', delivery_id, strftime(read_ts, '%Y-%m-%d %H:%M:%S') FROM delivery_records
)
WHERE key_1 IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
