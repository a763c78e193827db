SELECT
    order_key, restaurant_id, month,
    count(*) OVER stratum AS stratum_orders,
    stratum_orders / least(stratum_orders, 3) AS weight,
    order_value
FROM closed_orders
WINDOW stratum AS (PARTITION BY restaurant_id, month)
QUALIFY row_number() OVER (stratum ORDER BY sha256(order_key)) <= 3
