SELECT
    object_id AS order_key, first_seq,
    row_number() OVER (ORDER BY first_seq) AS queue_position,
    coalesce(miss, 'waiting') AS reason,
    first(object_id) OVER (ORDER BY first_seq) AS blocked_by
FROM order_queue
WHERE waits
