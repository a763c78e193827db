SELECT job, row_count, amount::DECIMAL(29, 5) AS amount
FROM (
    SELECT 'stg_ranks' AS job, count(*) AS row_count, NULL AS amount FROM stg_ranks
    UNION ALL SELECT 'stg_loyalty_users', count(*), NULL FROM stg_loyalty_users
    UNION ALL SELECT 'stg_events', count(*), NULL FROM stg_events
    UNION ALL SELECT 'stg_documents', count(*), NULL FROM staged_documents
    UNION ALL SELECT 'stg_couriers', count(*), NULL FROM stg_couriers
    UNION ALL SELECT 'stg_deliveries', count(*), NULL FROM stg_deliveries
    UNION ALL SELECT 'dim_users', count(*), NULL FROM dim_users
    UNION ALL SELECT 'dim_restaurants', count(*), NULL FROM dim_restaurants
    UNION ALL SELECT 'dim_timestamps', count(*), NULL FROM dim_timestamps
    UNION ALL SELECT 'dim_products', count(*), NULL FROM dim_products
    UNION ALL SELECT 'dim_orders', count(*), NULL FROM dim_orders
    UNION ALL SELECT 'dim_couriers', count(*), NULL FROM dim_couriers
    UNION ALL SELECT 'order_couriers', count(courier_id), NULL FROM order_couriers
    UNION ALL SELECT 'fact_product_sales', count(*), coalesce(sum(total_sum), 0)::DECIMAL(29, 5)
    FROM fact_product_sales
    UNION ALL SELECT 'fact_deliveries', count(*), coalesce(sum(tip_sum), 0)::DECIMAL(29, 5)
    FROM fact_deliveries
    UNION ALL SELECT 'courier_ledger', count(*), coalesce(sum(courier_reward_sum), 0)::DECIMAL(29, 5)
    FROM courier_ledger
    UNION ALL SELECT 'restaurant_settlement', count(*), coalesce(sum(restaurant_reward_sum), 0)::DECIMAL(29, 5)
    FROM restaurant_settlement
)
