SELECT min_by(first_seq, read_ts) AS id, courier_id, max_by(courier_name, read_ts) AS courier_name
FROM courier_polls
WHERE bad_field IS NULL
GROUP BY courier_id
