SELECT
    collection, object_id, update_ts,
    (row_number() OVER (PARTITION BY collection ORDER BY update_ts, object_id))::INTEGER AS position
FROM current_documents
WHERE update_ts > TIMESTAMP '2024-04-01' - INTERVAL 8 DAY
QUALIFY position <= 10000
