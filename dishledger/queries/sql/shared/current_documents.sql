SELECT * FROM document_records
WHERE object_id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY collection, object_id)
