SELECT
    row_number() OVER (ORDER BY first_seq, item_no) AS id, product_id, product_name, product_price,
    update_ts AS active_from, TIMESTAMP '2099-12-31' AS active_to, object_id AS restaurant_id
FROM (
    SELECT * FROM staged_documents JOIN menu_items USING (seq)
    WHERE collection = 'restaurants' AND is_valid AND is_valid_item
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY first_seq, item_no) = 1
)
