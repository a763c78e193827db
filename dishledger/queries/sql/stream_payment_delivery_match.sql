SELECT
    event_id, payment.order_key AS order_id, event_ts,
    count(DISTINCT delivery_id) AS deliveries, min(delivery_ts) AS first_delivery_ts
FROM valid_events AS payment
LEFT JOIN delivery_records AS delivery
    ON delivery.is_valid
    AND delivery.order_key = payment.order_key
    AND delivery_ts BETWEEN event_ts AND event_ts + INTERVAL 2 HOUR
WHERE is_payment
GROUP BY ALL
