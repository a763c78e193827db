SELECT
    id AS event_id, event_ts, event_type, event_value,
    CASE WHEN json_valid(event_value) AND regexp_matches(event_value, '^\s*\{') THEN event_value::JSON END AS doc
FROM loyalty_outbox
