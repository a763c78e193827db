WITH sold AS (
    SELECT order_key, sum(total_sum)::DECIMAL(29, 5) AS order_total FROM fact_product_sales GROUP BY order_key
), tipped AS (
    SELECT order_key, sum(tip_sum)::DECIMAL(24, 2) AS tips FROM fact_deliveries GROUP BY order_key
)
SELECT
    order_key, courier_id, settlement_year, settlement_month, order_total, tipped.tips, pay_percent,
    greatest(order_total * pay_percent * 0.01, pay_floor)::DECIMAL(14, 2) AS order_pay,
    order_total * pay_percent <= pay_floor * 100 AS at_floor
FROM ledger_orders
JOIN sold USING (order_key)
JOIN tipped USING (order_key)
JOIN courier_months USING (courier_id, settlement_year, settlement_month)
WHERE counting = 'paired'
