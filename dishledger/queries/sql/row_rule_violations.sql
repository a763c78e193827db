SELECT source, record_id, rule, count(*) AS hits
FROM (
    SELECT 'loyalty_ranks' AS source, id AS record_id, 'required' AS rule
    FROM loyalty_ranks WHERE name IS NULL OR bonus_percent IS NULL OR min_payment_threshold IS NULL
    UNION ALL
    SELECT 'loyalty_ranks', id, 'negative' FROM loyalty_ranks WHERE bonus_percent < 0 OR min_payment_threshold < 0
    UNION ALL
    SELECT 'loyalty_users', id, 'required' FROM loyalty_users WHERE order_user_id IS NULL
    UNION ALL
    SELECT 'loyalty_outbox', id, 'required'
    FROM loyalty_outbox WHERE event_ts IS NULL OR event_type IS NULL OR event_value IS NULL
    UNION ALL
    SELECT 'loyalty_outbox', event_id, 'negative'
    FROM loyalty_events JOIN payment_lines USING (event_id) WHERE bad_field IS NULL AND is_negative
    UNION ALL
    SELECT 'restaurant_docs', seq, 'negative' FROM menu_items WHERE product_price < 0
    UNION ALL
    SELECT source, seq, 'year_range'
    FROM document_records WHERE collection = 'orders' AND year(order_ts) NOT BETWEEN 2020 AND 2499
    UNION ALL
    SELECT 'delivery_feed', seq, 'rate_range' FROM delivery_records WHERE rate NOT BETWEEN 1 AND 5
)
GROUP BY ALL
