WITH RECURSIVE logins AS (
    SELECT
        object_id AS user_id,
        translate(trim(login, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM document_records WHERE collection = 'users' AND is_valid
), holdings (holder, held) AS (
    SELECT user_id, 'login:' || folded FROM logins WHERE folded != ''
    UNION SELECT user_id, 'account:' || id FROM loyalty_users JOIN logins ON order_user_id = user_id
), reached (user_id, other) AS (
    SELECT user_id, user_id FROM logins
    UNION SELECT user_id, b.holder FROM reached JOIN holdings AS a ON other = a.holder JOIN holdings AS b USING (held)
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id
