SELECT
    restaurant_id, month,
    (row_number() OVER (restaurant_month ORDER BY revenue DESC, product_id))::INTEGER AS position,
    product_id, pieces, revenue,
    revenue::VARCHAR::DOUBLE / nullif(sum(revenue) OVER restaurant_month, 0)::VARCHAR::DOUBLE AS share
FROM (
    SELECT
        restaurant_id, month, product_id,
        sum(quantity)::BIGINT AS pieces, sum(product_cost)::DECIMAL(29, 5) AS revenue
    FROM current_lines JOIN closed_orders USING (order_key)
    GROUP BY ALL
)
WINDOW restaurant_month AS (PARTITION BY restaurant_id, month)
QUALIFY position <= 5
