SELECT restaurant_id, product_id, min(update_ts) AS active_from, max(next_ts) AS active_to, product_name, product_price
FROM (
    SELECT *, version_no - row_number() OVER listing AS run
    FROM menu_versions JOIN listed_items USING (seq)
    WINDOW listing AS (PARTITION BY restaurant_id, product_id, product_name, product_price ORDER BY version_no)
)
GROUP BY restaurant_id, product_id, product_name, product_price, run
