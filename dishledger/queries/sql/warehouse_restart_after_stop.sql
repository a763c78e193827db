WITH jobs (job, row_count, position) AS (
    SELECT 'stg_events', count(*), max(id) FROM stg_events
    UNION ALL
    SELECT 'dim_users', count(*), max(id) FROM dim_users
    UNION ALL
    SELECT 'dim_restaurants', count(*), max(id) FROM dim_restaurants
    UNION ALL
    SELECT 'dim_products', (SELECT count(*) FROM dim_products), max(id) FROM dim_restaurants
    UNION ALL
    SELECT 'dim_timestamps', count(DISTINCT order_ts), max(first_seq)
    FROM staged_documents WHERE collection = 'orders' AND year(order_ts) BETWEEN 2020 AND 2499
    UNION ALL
    SELECT 'dim_orders', count(*), max(id) FROM dim_orders
    UNION ALL
    SELECT 'fact_product_sales', (SELECT count(*) FROM fact_product_sales), max(event_id)
    FROM judged_payments WHERE reason IS NULL
)
SELECT job, row_count, coalesce(position, -1) AS last_loaded FROM jobs
