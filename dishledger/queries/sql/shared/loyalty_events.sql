-- The events of the three known types, with their readable fields and the sums over their lines.
WITH sums AS (
    SELECT
        event_id,
        bool_or(is_unreadable) AS has_unreadable_line,
        count(*) FILTER (is_negative) AS negative_lines,
        coalesce(sum(product_cost), 0) AS cost,
        coalesce(sum(bonus_payment), 0) AS paid,
        coalesce(sum(bonus_grant), 0) AS granted
    FROM parsed_outbox LEFT JOIN payment_lines USING (event_id)
    GROUP BY event_id
)
SELECT
    *,
    event_type = 'bonus_transaction' AS is_payment,
    event_type = 'user_rank' AS is_rank,
    event_type = 'user_balance' AS is_balance,
    CASE WHEN json_type(doc, '/user_id') LIKE '%BIGINT' THEN try_cast(doc ->> 'user_id' AS BIGINT) END AS account_id,
    CASE WHEN json_type(doc, '/order_id') = 'VARCHAR' THEN doc ->> 'order_id' END AS order_key,
    try_cast(regexp_extract(doc ->> 'order_date', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$') AS TIMESTAMP) AS order_date,
    CASE WHEN is_rank AND json_type(doc, '/rank_id') LIKE '%BIGINT' THEN try_cast(doc ->> 'rank_id' AS BIGINT) END
        AS rank_id,
    CASE WHEN is_rank AND json_type(doc, '/rank_name') = 'VARCHAR' THEN doc ->> 'rank_name' END AS rank_name,
    CASE WHEN is_rank THEN try_cast((doc -> 'rank_award')::VARCHAR AS DECIMAL(19, 5)) END AS rank_award,
    CASE WHEN is_balance THEN try_cast((doc -> 'balance')::VARCHAR AS DECIMAL(19, 5)) END AS balance,
    CASE
        WHEN account_id IS NULL THEN 'user_id'
        WHEN is_payment AND order_key IS NULL THEN 'order_id'
        WHEN is_payment AND order_date IS NULL THEN 'order_date'
        WHEN is_payment AND json_type(doc, '/product_payments') IS DISTINCT FROM 'ARRAY' THEN 'product_payments'
        WHEN has_unreadable_line THEN 'product_payments'
        WHEN is_rank AND rank_id IS NULL THEN 'rank_id'
        WHEN is_rank AND rank_name IS NULL THEN 'rank_name'
        WHEN is_rank AND rank_award IS NULL THEN 'rank_award'
        WHEN is_balance AND balance IS NULL THEN 'balance'
    END AS bad_field,
    bad_field IS NULL AND event_ts IS NOT NULL AND negative_lines = 0 AS is_valid
FROM parsed_outbox JOIN sums USING (event_id)
WHERE event_type IN ('bonus_transaction', 'user_rank', 'user_balance')
