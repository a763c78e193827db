SELECT
    event_id, line_no, event_ts, account_id AS user_id, order_key AS order_id, order_date,
    product_id, product_name, price, quantity, product_cost, bonus_payment, bonus_grant
FROM loyalty_events JOIN payment_lines USING (event_id)
WHERE bad_field IS NULL
