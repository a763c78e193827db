SELECT
    restaurant_id, month, deliveries,
    durations[(deliveries * 50 + 99) // 100] AS p50_seconds,
    durations[(deliveries * 90 + 99) // 100] AS p90_seconds,
    durations[(deliveries * 99 + 99) // 100] AS p99_seconds,
    rate_avg
FROM (
    SELECT
        restaurant_id, month,
        count(*) AS deliveries,
        list_sort(list(date_diff('second', order_ts, delivery_ts))) AS durations,
        sum(rate) / count(*) AS rate_avg
    FROM current_deliveries JOIN closed_orders USING (order_key)
    WHERE delivery_ts >= order_ts
    GROUP BY ALL
)
