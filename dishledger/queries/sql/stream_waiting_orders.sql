WITH arrivals AS (
    SELECT * FROM document_records
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY collection, object_id ORDER BY read_ts, seq) = 1
)
SELECT
    placed.object_id AS order_key, placed.user_id, placed.restaurant_id, placed.read_ts AS arrived_ts,
    CASE WHEN customer.seq IS NOT NULL AND restaurant.seq IS NOT NULL
        THEN greatest(placed.read_ts, customer.read_ts, restaurant.read_ts)
    END AS released_ts,
    CASE WHEN released_ts IS NULL THEN 'waiting' WHEN released_ts = arrived_ts THEN 'at_once' ELSE 'delayed' END
        AS outcome
FROM arrivals AS placed
LEFT JOIN arrivals AS customer ON customer.collection = 'users' AND customer.object_id = placed.user_id
LEFT JOIN arrivals AS restaurant
    ON restaurant.collection = 'restaurants' AND restaurant.object_id = placed.restaurant_id
WHERE placed.collection = 'orders'
