WITH ends AS (
    SELECT object_id AS order_key, min_by(state, seq) AS was, max_by(state, seq) AS became
    FROM (SELECT *, struct_pack(order_status, order_ts, restaurant_id, user_id) AS state FROM document_records)
    WHERE collection = 'orders' AND is_valid
    GROUP BY object_id
)
SELECT
    order_key,
    was.order_status AS first_status, became.order_status AS last_status,
    was.order_ts AS first_date, became.order_ts AS last_date,
    (coalesce(order_value, 0) * ((last_status = 'CLOSED')::INTEGER - (first_status = 'CLOSED')::INTEGER))
        ::DECIMAL(29, 5) AS revenue_change
FROM ends LEFT JOIN order_values USING (order_key)
WHERE was != became
