SELECT *, min(seq) OVER document AS first_seq
FROM document_records
WHERE object_id IS NOT NULL AND update_ts > read_ts - INTERVAL 8 DAY
WINDOW document AS (PARTITION BY collection, object_id)
QUALIFY seq = max(seq) OVER document
