WITH breaks AS (
    SELECT
        *,
        delivery_ts - lag(delivery_ts) OVER (PARTITION BY courier_id ORDER BY delivery_ts) > INTERVAL 4 HOUR AS is_break
    FROM current_deliveries
), numbered AS (
    SELECT *, 1 + count(*) FILTER (is_break) OVER (PARTITION BY courier_id ORDER BY delivery_ts) AS shift FROM breaks
)
SELECT
    courier_id, shift::INTEGER AS shift_no, min(delivery_ts) AS first_ts, max(delivery_ts) AS last_ts,
    count(*) AS deliveries, sum(tip_sum)::DECIMAL(24, 2) AS tips, sum(rate) / count(*) AS rate_avg
FROM numbered
GROUP BY ALL
