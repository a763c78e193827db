SELECT
    delivery_id,
    min_by(order_key, read_ts) AS order_key,
    min_by(courier_id, read_ts) AS courier_id,
    max_by(rate, read_ts) AS rate,
    max_by(tip_sum, read_ts) AS tip_sum,
    max_by(delivery_ts, read_ts) AS delivery_ts,
    min(read_ts) AS load_ts
FROM judged_deliveries
WHERE reason IS NULL
GROUP BY delivery_id
