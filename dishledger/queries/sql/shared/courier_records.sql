SELECT
    *,
    CASE WHEN json_type(doc, '/_id') = 'VARCHAR' THEN doc ->> '_id' END AS courier_id,
    CASE WHEN json_type(doc, '/name') = 'VARCHAR' THEN doc ->> 'name' END AS courier_name,
    CASE WHEN courier_id IS NULL THEN '_id' WHEN courier_name IS NULL THEN 'name' END AS bad_field
FROM (
    SELECT DISTINCT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc
    FROM courier_feed
)
