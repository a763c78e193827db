SELECT
    event_id,
    if(reason = 'malformed', NULL, order_key) AS order_id,
    reason,
    if(reason = 'malformed', NULL, cost)::DECIMAL(29, 5) AS amount,
    event_id < (SELECT coalesce(max(event_id), -1) FROM judged_payments WHERE reason IS NULL) AS lost
FROM judged_payments
WHERE reason IS NOT NULL
