WITH both_marts (settlement_year, settlement_month, sold, rewards, fee, delivered, pay) AS (
    SELECT
        year(settlement_date)::INTEGER, month(settlement_date)::INTEGER,
        orders_total_sum, restaurant_reward_sum, order_processing_fee, 0, 0
    FROM restaurant_settlement
    UNION ALL
    SELECT settlement_year, settlement_month, 0, 0, 0, orders_total_sum, courier_order_sum FROM courier_ledger
)
SELECT
    settlement_year, settlement_month,
    sum(sold)::DECIMAL(24, 2) AS restaurant_total,
    sum(rewards)::DECIMAL(24, 2) AS restaurant_rewards,
    sum(fee)::DECIMAL(24, 2) AS fees,
    sum(delivered)::DECIMAL(24, 2) AS courier_total,
    sum(pay)::DECIMAL(24, 2) AS courier_pay,
    sum(sold - delivered)::DECIMAL(24, 2) AS total_gap,
    sum(fee - pay)::DECIMAL(24, 2) AS margin
FROM both_marts
GROUP BY ALL
