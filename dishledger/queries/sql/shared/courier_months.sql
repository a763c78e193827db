-- Each courier month priced twice: over all pairs of an order's sales and deliveries, and over each row once.
WITH counted AS (
    SELECT 'paired' AS counting, order_key, total_sum, rate, tip_sum
    FROM fact_product_sales JOIN fact_deliveries USING (order_key)
    UNION ALL SELECT 'fair', order_key, total_sum, NULL, NULL FROM fact_product_sales
    UNION ALL SELECT 'fair', order_key, NULL, rate, tip_sum FROM fact_deliveries
), months AS (
    SELECT
        counting, courier_id, settlement_year, settlement_month,
        count(DISTINCT order_key) AS orders_count,
        sum(total_sum) AS total,
        sum(rate) / count(rate) AS rating,
        sum(tip_sum) AS tips
    FROM ledger_orders JOIN counted USING (order_key)
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN rating < 4 THEN 1 WHEN rating < 4.5 THEN 2 WHEN rating < 4.9 THEN 3 ELSE 4 END AS tier,
    [5, 7, 8, 10][tier] AS pay_percent,
    [100, 150, 175, 200][tier] AS pay_floor,
    greatest(total::VARCHAR::DOUBLE / orders_count * (pay_percent / 100), pay_floor) * orders_count AS pay,
    printf('%.2f', rating)::DECIMAL(3, 2) AS rounded_rating,
    printf('%.2f', pay + tips::VARCHAR::DOUBLE * 0.95e0)::DECIMAL(14, 2) AS reward
FROM months
