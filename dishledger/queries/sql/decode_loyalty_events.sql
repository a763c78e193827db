SELECT event_id, event_ts, event_type, account_id AS user_id, rank_id, rank_name, rank_award, balance
FROM valid_events
WHERE NOT is_payment
