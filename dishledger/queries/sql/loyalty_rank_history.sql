WITH compared AS (
    SELECT *, rank_id IS DISTINCT FROM lag(rank_id) OVER (PARTITION BY account_id ORDER BY event_ts, event_id) AS starts
    FROM valid_events WHERE is_rank
), numbered AS (
    SELECT
        *,
        (count(*) FILTER (starts) OVER (PARTITION BY account_id ORDER BY event_ts, event_id))::INTEGER AS period_no
    FROM compared
)
SELECT
    account_id AS user_id, period_no, rank_id,
    lag(rank_id) OVER periods AS previous_rank_id,
    min(event_ts) AS held_from,
    lead(min(event_ts)) OVER periods AS held_to,
    sum(rank_award)::DECIMAL(29, 5) AS awards
FROM numbered
GROUP BY account_id, period_no, rank_id
WINDOW periods AS (PARTITION BY account_id ORDER BY period_no)
