WITH with_menu AS (
    SELECT order_key, placed.restaurant_id, menu.seq
    FROM current_orders AS placed
    ASOF LEFT JOIN menu_versions AS menu ON placed.restaurant_id = menu.restaurant_id AND order_ts >= update_ts
)
SELECT
    order_key AS order_id, product_id, restaurant_id, price, product_price AS menu_price, quantity, product_cost,
    CASE
        WHEN product_price IS NULL THEN 'not_on_menu'
        WHEN price != product_price THEN 'price_differs'
        WHEN product_cost != price * quantity THEN 'cost_differs'
    END AS finding
FROM current_lines JOIN with_menu USING (order_key) LEFT JOIN listed_items USING (seq, product_id)
WHERE finding IS NOT NULL
