SELECT first_seq AS id, object_id AS user_id, name AS user_name, login AS user_login
FROM staged_documents
WHERE collection = 'users' AND is_valid
