SELECT
    first_seq AS id, object_id AS restaurant_id, name AS restaurant_name,
    update_ts AS active_from, TIMESTAMP '2099-12-31' AS active_to
FROM staged_documents
WHERE collection = 'restaurants' AND is_valid
