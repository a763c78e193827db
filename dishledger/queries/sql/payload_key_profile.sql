WITH payloads AS (
    SELECT source, read_ts AS seen, doc FROM document_records
    UNION ALL SELECT 'courier_feed', read_ts, doc FROM courier_records
    UNION ALL SELECT 'delivery_feed', read_ts, doc FROM delivery_records
    UNION ALL SELECT 'loyalty_outbox', event_ts, doc FROM parsed_outbox
)
SELECT
    source,
    member.key AS json_key,
    CASE
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type)
    END AS json_type,
    count(*) AS payloads, min(seen) AS first_seen, max(seen) AS last_seen
FROM payloads, json_each(doc) AS member
GROUP BY ALL
