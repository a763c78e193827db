WITH counted AS (
    SELECT * FROM valid_events WHERE is_payment QUALIFY event_id = min(event_id) OVER (PARTITION BY event_value)
)
SELECT
    window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS payments, sum(cost)::DECIMAL(29, 5) AS amount, sum(paid)::DECIMAL(29, 5) AS bonus_paid
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM counted
)
GROUP BY window_start
