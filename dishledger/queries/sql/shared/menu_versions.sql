SELECT
    seq, restaurant_id, update_ts,
    row_number() OVER in_time AS version_no,
    lead(update_ts, 1, TIMESTAMP '2099-12-31') OVER in_time AS next_ts
FROM (
    SELECT object_id AS restaurant_id, update_ts, max(seq) AS seq
    FROM document_records WHERE collection = 'restaurants' AND is_valid GROUP BY ALL
)
WINDOW in_time AS (PARTITION BY restaurant_id ORDER BY update_ts)
