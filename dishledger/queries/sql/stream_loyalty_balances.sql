SELECT
    account_id AS user_id,
    last(balance ORDER BY event_ts, event_id) FILTER (is_balance) AS balance,
    max(event_ts) FILTER (is_balance) AS balance_ts,
    max(balance) AS peak_balance,
    last(rank_id ORDER BY event_ts, event_id) FILTER (is_rank) AS rank_id,
    count(*) AS events
FROM valid_events
WHERE NOT is_payment
GROUP BY account_id
