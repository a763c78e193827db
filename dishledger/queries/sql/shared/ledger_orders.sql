-- The orders that the courier ledger counts, with their courier month.
SELECT order_key, courier_id, year(order_ts)::INTEGER AS settlement_year, month(order_ts)::INTEGER AS settlement_month
FROM order_couriers JOIN dim_orders USING (order_key, order_status)
WHERE order_status = 'CLOSED'
    AND courier_id IS NOT NULL
    AND order_key IN (SELECT order_key FROM fact_product_sales)
    AND order_key IN (SELECT order_key FROM fact_deliveries)
