WITH spans AS (
    SELECT
        unnest(['restaurant', 'platform']) AS scope, unnest([restaurant_id, '']) AS member,
        order_ts, min(delivery_ts) AS closed_ts
    FROM current_deliveries JOIN closed_orders USING (order_key)
    WHERE delivery_ts > order_ts
    GROUP BY order_key, restaurant_id, order_ts
), steps AS (
    SELECT scope, member, unnest([order_ts, closed_ts]) AS instant, unnest([1, -1]) AS step FROM spans
)
SELECT
    scope, member AS restaurant_id, count(*) // 2 AS orders,
    max(under_way)::BIGINT AS peak_open, first(instant ORDER BY under_way DESC, instant) AS peak_ts
FROM (SELECT *, sum(step) OVER (PARTITION BY scope, member ORDER BY instant) AS under_way FROM steps)
GROUP BY scope, member
