-- Every record of the three collections, once, with its readable fields.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc
    FROM (
        SELECT 'users' AS collection, 'user_docs' AS source, * FROM user_docs
        UNION SELECT 'restaurants', 'restaurant_docs', * FROM restaurant_docs
        UNION SELECT 'orders', 'order_docs', * FROM order_docs
    )
), by_type AS (
    SELECT
        *,
        list_transform(
            [doc -> '_id', doc -> '$.restaurant.id', doc -> '$.user.id'],
            lambda v: CASE 'VARCHAR'
                WHEN json_type(v) THEN v ->> '$'
                WHEN json_type(v, '/$oid') THEN v ->> '/$oid'
            END
        ) AS ids,
        list_transform(
            [doc -> 'update_ts', doc -> 'date'],
            lambda v: try_cast(coalesce(
                regexp_extract(v ->> '/$date', '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(\.\d+)?Z$', 1),
                regexp_extract(v ->> '$', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$')
            ) AS TIMESTAMP)
        ) AS times,
        list_transform(
            [doc -> 'name', doc -> 'login', doc -> 'final_status'],
            lambda v: CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' END
        ) AS texts
    FROM parsed
)
SELECT
    collection, source, seq, read_ts, body, doc,
    ids[1] AS object_id, ids[2] AS restaurant_id, ids[3] AS user_id,
    times[1] AS update_ts, times[2] AS order_ts,
    texts[1] AS name, texts[2] AS login, texts[3] AS order_status,
    CASE
        WHEN object_id IS NULL THEN '_id'
        WHEN collection != 'orders' AND name IS NULL THEN 'name'
        WHEN collection = 'users' AND login IS NULL THEN 'login'
        WHEN collection = 'orders' AND order_ts IS NULL THEN 'date'
        WHEN collection = 'orders' AND order_status IS NULL THEN 'final_status'
        WHEN collection = 'orders' AND restaurant_id IS NULL THEN 'restaurant.id'
        WHEN collection = 'orders' AND user_id IS NULL THEN 'user.id'
        WHEN update_ts IS NULL THEN 'update_ts'
    END AS bad_field,
    bad_field IS NULL AND (collection != 'orders' OR year(order_ts) BETWEEN 2020 AND 2499) AS is_valid
FROM by_type
