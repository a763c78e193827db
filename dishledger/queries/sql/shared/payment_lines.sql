-- The lines of every payment, readable or not.
SELECT
    event_id, line_no,
    CASE WHEN json_type(line, '/product_id') = 'VARCHAR' THEN line ->> 'product_id' END AS product_id,
    CASE WHEN json_type(line, '/product_name') = 'VARCHAR' THEN line ->> 'product_name' END AS product_name,
    try_cast((line -> 'price')::VARCHAR AS DECIMAL(19, 5)) AS price,
    CASE WHEN json_type(line, '/quantity') LIKE '%BIGINT' THEN try_cast(line ->> 'quantity' AS INTEGER) END AS quantity,
    try_cast((line -> 'product_cost')::VARCHAR AS DECIMAL(19, 5)) AS product_cost,
    try_cast((line -> 'bonus_payment')::VARCHAR AS DECIMAL(19, 5)) AS bonus_payment,
    try_cast((line -> 'bonus_grant')::VARCHAR AS DECIMAL(19, 5)) AS bonus_grant,
    product_id || product_name || price || quantity || product_cost || bonus_payment || bonus_grant IS NULL
        AS is_unreadable,
    least(price, quantity, product_cost, bonus_payment, bonus_grant) < 0 AS is_negative
FROM (
    SELECT event_id, unnest(lines) AS line, (generate_subscripts(lines, 1) - 1)::INTEGER AS line_no
    FROM (
        SELECT event_id, doc -> '$.product_payments[*]' AS lines
        FROM parsed_outbox WHERE event_type = 'bonus_transaction'
    )
)
