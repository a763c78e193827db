SELECT DISTINCT
    epoch(order_ts)::BIGINT AS id, order_ts AS ts,
    year(order_ts)::INTEGER AS year, month(order_ts)::INTEGER AS month, day(order_ts)::INTEGER AS day,
    strftime(order_ts, '%H:%M:%S') AS time, order_ts::DATE AS date
FROM staged_documents
WHERE collection = 'orders' AND year(order_ts) BETWEEN 2020 AND 2499
