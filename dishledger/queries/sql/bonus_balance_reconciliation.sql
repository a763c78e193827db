WITH reports AS (
    SELECT
        *,
        sum(granted - paid + coalesce(rank_award, 0))
            OVER (PARTITION BY account_id ORDER BY event_ts, event_id) AS moved
    FROM valid_events
    QUALIFY is_balance
)
SELECT
    event_id, account_id AS user_id, balance,
    lag(balance) OVER in_time AS previous_balance,
    (moved - lag(moved, 1, 0) OVER in_time)::DECIMAL(29, 5) AS movement,
    (balance - previous_balance - movement)::DECIMAL(29, 5) AS discrepancy
FROM reports
WINDOW in_time AS (PARTITION BY account_id ORDER BY event_ts, event_id)
