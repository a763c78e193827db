SELECT
    source, record_id,
    if(doc IS NULL, 'not_object', 'unreadable_field') AS reason,
    if(doc IS NULL, NULL, bad_field) AS field,
    payload
FROM (
    SELECT source, seq AS record_id, doc, bad_field, body AS payload FROM document_records
    UNION ALL SELECT 'courier_feed', seq, doc, bad_field, body FROM courier_records
    UNION ALL SELECT 'delivery_feed', seq, doc, bad_field, body FROM delivery_records
    UNION ALL SELECT 'loyalty_outbox', event_id, doc, bad_field, event_value FROM loyalty_events
)
WHERE bad_field IS NOT NULL
