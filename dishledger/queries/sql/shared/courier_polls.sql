SELECT *, min(seq) OVER in_poll AS first_seq
FROM courier_records
WHERE courier_id IS NOT NULL
WINDOW in_poll AS (PARTITION BY read_ts, courier_id)
QUALIFY seq = max(seq) OVER in_poll
