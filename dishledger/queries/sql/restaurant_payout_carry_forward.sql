WITH RECURSIVE days AS (
    SELECT
        restaurant_id, settlement_date, restaurant_reward_sum AS reward,
        row_number() OVER (PARTITION BY restaurant_id ORDER BY settlement_date) AS day_no
    FROM restaurant_settlement
), debts AS (
    SELECT restaurant_id, day_no, 0::DECIMAL(24, 2) AS debt_before FROM days WHERE day_no = 1
    UNION ALL
    SELECT restaurant_id, day_no + 1, greatest(debt_before - reward, 0)::DECIMAL(24, 2)
    FROM debts JOIN days USING (restaurant_id, day_no)
)
SELECT
    restaurant_id, settlement_date, reward, debt_before,
    greatest(reward - debt_before, 0)::DECIMAL(24, 2) AS payout,
    greatest(debt_before - reward, 0)::DECIMAL(24, 2) AS debt_after
FROM days JOIN debts USING (restaurant_id, day_no)
