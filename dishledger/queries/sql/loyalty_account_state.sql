WITH spending AS (
    SELECT id, order_user_id, coalesce(sum(product_cost), 0)::DECIMAL(29, 5) AS spent
    FROM stg_loyalty_users LEFT JOIN current_lines ON account_id = id
    GROUP BY ALL
)
SELECT
    spending.id AS account_id, order_user_id, profile.name AS user_name, rank_id, held.bonus_percent, balance, spent,
    (
        SELECT first(earned.id ORDER BY earned.min_payment_threshold DESC, earned.id)
        FROM stg_ranks AS earned WHERE earned.min_payment_threshold <= spent
    ) AS earned_rank_id
FROM spending
LEFT JOIN current_documents AS profile ON collection = 'users' AND is_valid AND object_id = order_user_id
LEFT JOIN stream_loyalty_balances AS standing ON standing.user_id = spending.id
LEFT JOIN stg_ranks AS held ON held.id = rank_id
