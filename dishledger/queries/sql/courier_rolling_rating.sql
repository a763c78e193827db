WITH rated AS (
    SELECT DISTINCT
        courier_id, delivery_ts::DATE AS day,
        count(*) OVER recent AS deliveries_30d,
        sum(rate) OVER recent / count(*) OVER recent AS rate_avg_30d,
        CASE WHEN rate_avg_30d < 4 THEN 1 WHEN rate_avg_30d < 4.5 THEN 2 WHEN rate_avg_30d < 4.9 THEN 3 ELSE 4 END
            AS tier
    FROM current_deliveries
    WINDOW recent AS (PARTITION BY courier_id ORDER BY delivery_ts::DATE RANGE INTERVAL 29 DAY PRECEDING)
)
SELECT
    *,
    coalesce(['down', 'same', 'up'][2 + sign(tier - lag(tier) OVER (PARTITION BY courier_id ORDER BY day))], 'first')
        AS move
FROM rated
