WITH polls AS (
    SELECT read_ts, count(*) AS records, count(*) FILTER (NOT is_valid) AS invalid_records
    FROM document_records WHERE collection = 'orders' GROUP BY read_ts
), additions AS (
    SELECT read_ts, count(*) AS added
    FROM (
        SELECT min(read_ts) AS read_ts
        FROM document_records JOIN polls USING (read_ts)
        WHERE collection = 'orders' AND invalid_records = 0
        GROUP BY object_id
    )
    GROUP BY read_ts
)
SELECT
    read_ts, records, invalid_records, invalid_records = 0 AS committed,
    coalesce(sum(added) OVER (ORDER BY read_ts), 0)::BIGINT AS orders_after
FROM polls LEFT JOIN additions USING (read_ts)
