SELECT id, event_ts, event_type, event_value
FROM loyalty_outbox
WHERE id >= 0 AND event_ts IS NOT NULL AND event_type IS NOT NULL AND event_value IS NOT NULL
