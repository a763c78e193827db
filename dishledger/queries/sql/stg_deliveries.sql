SELECT delivery_id AS object_id, body AS object_value, first_seq, read_ts AS load_ts
FROM delivery_polls
WHERE read_ts = (SELECT max(read_ts) FROM delivery_feed)
