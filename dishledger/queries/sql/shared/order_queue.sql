-- The valid staged orders. From the first miss on, all wait.
SELECT *, count(miss) OVER (ORDER BY first_seq) > 0 AS waits
FROM (
    SELECT
        *,
        CASE
            WHEN restaurant_id NOT IN (SELECT restaurant_id FROM dim_restaurants) THEN 'unknown_restaurant'
            WHEN user_id NOT IN (SELECT user_id FROM dim_users) THEN 'unknown_user'
        END AS miss
    FROM staged_documents
    WHERE collection = 'orders' AND is_valid
)
