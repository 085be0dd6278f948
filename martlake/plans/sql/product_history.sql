WITH versions AS (
    SELECT product_id, sku, brand, collection, cost_price, mrp, product_status, NULL AS change_seq, NULL AS valid_from
    FROM products
    UNION ALL
    SELECT DISTINCT product_id, sku, brand, collection, cost_price, mrp, product_status, change_seq, changed_at
    FROM product_changes
)
SELECT product_id, row_number() OVER w AS version, sku, brand, collection, cost_price, mrp, product_status,
       valid_from, lead(valid_from) OVER w AS valid_to, lead(product_id) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY product_id ORDER BY change_seq NULLS FIRST)
