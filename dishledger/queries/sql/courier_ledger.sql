SELECT
    courier_id, courier_name, settlement_year, settlement_month, orders_count,
    total::DECIMAL(14, 2) AS orders_total_sum,
    rounded_rating AS rate_avg,
    printf('%.2f', total::VARCHAR::DOUBLE * 0.25e0)::DECIMAL(14, 2) AS order_processing_fee,
    printf('%.2f', pay)::DECIMAL(14, 2) AS courier_order_sum,
    tips::DECIMAL(14, 2) AS courier_tips_sum,
    reward AS courier_reward_sum
FROM courier_months JOIN dim_couriers USING (courier_id)
WHERE counting = 'paired'
