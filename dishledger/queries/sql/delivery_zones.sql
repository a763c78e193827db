WITH RECURSIVE ties AS (
    SELECT
        'courier:' || courier_id AS a, 'restaurant:' || restaurant_id AS b,
        count(*) >= 2
            AND count(*) * 20 >= sum(count(*)) OVER (PARTITION BY courier_id)
            AND count(*) * 20 >= sum(count(*)) OVER (PARTITION BY restaurant_id) AS is_link
    FROM current_deliveries JOIN current_orders USING (order_key)
    GROUP BY courier_id, restaurant_id
), both_ways AS (
    SELECT a, b, is_link FROM ties UNION ALL SELECT b, a, is_link FROM ties
), reached (member, other) AS (
    SELECT a, a FROM both_ways
    UNION SELECT member, b FROM reached JOIN both_ways ON other = a AND is_link
)
SELECT
    split_part(member, ':', 1) AS kind, substring(member, instr(member, ':') + 1) AS member_id,
    min(other) AS zone_id, count(*) AS zone_size
FROM reached
GROUP BY member
