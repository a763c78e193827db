SELECT
    event_ts::DATE AS event_day, event_type,
    count(*) AS events, min(id) AS min_id, max(id) AS max_id, sum(strlen(event_value))::BIGINT AS payload_bytes
FROM loyalty_outbox
WHERE event_ts IS NOT NULL AND event_type IS NOT NULL AND event_value IS NOT NULL
GROUP BY ALL
