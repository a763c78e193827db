WITH ranked AS (
    SELECT *, last(rank_id IGNORE NULLS) OVER (PARTITION BY account_id ORDER BY event_ts, event_id) AS held
    FROM valid_events
)
SELECT
    event_id, account_id AS user_id, held AS rank_id, granted::DECIMAL(29, 5) AS granted,
    ((cost - paid) * bonus_percent * 0.01)::DECIMAL(24, 2) AS expected,
    CASE
        WHEN expected IS NULL THEN 'no_rank'
        WHEN abs(granted - expected) <= 0.01 THEN 'ok'
        WHEN granted > expected THEN 'over'
        ELSE 'under'
    END AS finding
FROM ranked LEFT JOIN stg_ranks ON id = held
WHERE is_payment
