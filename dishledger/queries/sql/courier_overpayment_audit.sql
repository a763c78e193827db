SELECT
    courier_id, settlement_year, settlement_month,
    paired.reward AS ledger_reward,
    fair.total::DECIMAL(14, 2) AS fair_total,
    fair.tips::DECIMAL(14, 2) AS fair_tips,
    fair.rounded_rating AS fair_rate_avg,
    fair.reward AS fair_reward,
    (paired.reward - fair.reward)::DECIMAL(14, 2) AS overpaid
FROM courier_months AS paired JOIN courier_months AS fair USING (courier_id, settlement_year, settlement_month)
WHERE paired.counting = 'paired' AND fair.counting = 'fair'
