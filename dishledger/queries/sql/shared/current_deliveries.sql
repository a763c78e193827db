SELECT delivery_id, order_key, courier_id, rate, tip_sum, delivery_ts
FROM delivery_records
QUALIFY is_valid AND seq = max(seq) OVER (PARTITION BY delivery_id)
