SELECT
    *,
    CASE WHEN json_type(doc, '/delivery_id') = 'VARCHAR' THEN doc ->> 'delivery_id' END AS delivery_id,
    CASE WHEN json_type(doc, '/order_id') = 'VARCHAR' THEN doc ->> 'order_id' END AS order_key,
    CASE WHEN json_type(doc, '/courier_id') = 'VARCHAR' THEN doc ->> 'courier_id' END AS courier_id,
    CASE WHEN json_type(doc, '/rate') LIKE '%BIGINT' THEN try_cast(doc ->> 'rate' AS INTEGER) END AS rate,
    try_cast(coalesce((doc -> 'tip_sum')::VARCHAR, '0') AS DECIMAL(14, 2)) AS tip_sum,
    try_cast(
        regexp_extract(doc ->> 'delivery_ts', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?$') AS TIMESTAMP
    ) AS delivery_ts,
    CASE
        WHEN delivery_id IS NULL THEN 'delivery_id'
        WHEN order_key IS NULL THEN 'order_id'
        WHEN courier_id IS NULL THEN 'courier_id'
        WHEN rate IS NULL THEN 'rate'
        WHEN tip_sum IS NULL THEN 'tip_sum'
        WHEN delivery_ts IS NULL THEN 'delivery_ts'
    END AS bad_field,
    bad_field IS NULL AND rate BETWEEN 1 AND 5 AS is_valid
FROM (
    SELECT DISTINCT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc
    FROM delivery_feed
)
