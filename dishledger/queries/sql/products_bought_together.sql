WITH items AS (
    SELECT order_key, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM current_lines WHERE quantity > 0
)
SELECT
    a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT order_key) FROM items) / (a.baskets * b.baskets) AS lift
FROM items AS a JOIN items AS b ON a.order_key = b.order_key AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 3
