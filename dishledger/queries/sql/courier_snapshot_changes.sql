WITH polls AS (
    SELECT read_ts, lead(read_ts) OVER (ORDER BY read_ts) AS next_ts FROM (SELECT DISTINCT read_ts FROM courier_feed)
), earlier AS (
    SELECT next_ts AS read_ts, courier_id, courier_name AS old_name, seq
    FROM courier_polls JOIN polls USING (read_ts)
    WHERE next_ts IS NOT NULL
)
SELECT
    read_ts, courier_id,
    CASE
        WHEN earlier.seq IS NULL THEN 'joined'
        WHEN later.seq IS NULL THEN 'left'
        WHEN old_name IS DISTINCT FROM courier_name THEN 'renamed'
    END AS change,
    old_name, courier_name AS new_name
FROM earlier FULL JOIN courier_polls AS later USING (read_ts, courier_id)
WHERE change IS NOT NULL
