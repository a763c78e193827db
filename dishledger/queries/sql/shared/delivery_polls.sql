SELECT *, min(seq) OVER in_poll AS first_seq
FROM delivery_records
WHERE delivery_id IS NOT NULL
WINDOW in_poll AS (PARTITION BY read_ts, delivery_id)
QUALIFY seq = max(seq) OVER in_poll
