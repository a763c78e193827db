SELECT order_key, row_number() OVER (ORDER BY batch, first_seq) AS id, batch, first_seq
FROM (
    SELECT object_id AS order_key, if(read_ts < TIMESTAMP '2024-03-01', 1, 2) AS batch, seq AS first_seq
    FROM document_records
    WHERE collection = 'orders' AND object_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY batch, seq) = 1
)
