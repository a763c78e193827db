SELECT * FROM menu_items WHERE is_valid_item QUALIFY item_no = min(item_no) OVER (PARTITION BY seq, product_id)
