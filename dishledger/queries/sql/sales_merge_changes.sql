WITH sides AS (
    SELECT
        event_ts < TIMESTAMP '2024-03-01' AS is_stored, order_key AS order_id, product_id, event_id, product_cost,
        [price, quantity, product_cost, bonus_payment, bonus_grant] AS numbers
    FROM valid_events JOIN payment_lines USING (event_id)
    QUALIFY row_number() OVER (PARTITION BY is_stored, order_key, product_id ORDER BY event_id DESC, line_no DESC) = 1
)
SELECT
    order_id, product_id,
    CASE
        WHEN earlier.event_id IS NULL THEN 'inserted'
        WHEN batch.event_id IS NULL THEN 'kept'
        WHEN earlier.numbers = batch.numbers THEN 'unchanged'
        ELSE 'updated'
    END AS action,
    earlier.product_cost AS old_cost,
    coalesce(batch.product_cost, earlier.product_cost) AS new_cost,
    coalesce(batch.event_id, earlier.event_id) AS event_id
FROM (SELECT * FROM sides WHERE is_stored) AS earlier
FULL JOIN (SELECT * FROM sides WHERE NOT is_stored) AS batch USING (order_id, product_id)
