-- The items of every restaurant record, which `seq` identifies.
SELECT
    seq, item_no,
    CASE 'VARCHAR'
        WHEN json_type(item, '/_id') THEN item ->> '_id'
        WHEN json_type(item, '/_id/$oid') THEN item ->> '/_id/$oid'
    END AS product_id,
    CASE WHEN json_type(item, '/name') = 'VARCHAR' THEN item ->> 'name' END AS product_name,
    try_cast((item -> 'price')::VARCHAR AS DECIMAL(19, 5)) AS product_price,
    product_id IS NOT NULL AND product_name IS NOT NULL AND coalesce(product_price >= 0, false) AS is_valid_item
FROM (
    SELECT seq, unnest(menu) AS item, generate_subscripts(menu, 1) AS item_no
    FROM (SELECT seq, doc -> '$.menu[*]' AS menu FROM document_records WHERE collection = 'restaurants')
)
