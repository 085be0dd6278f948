-- key_violations: null, duplicate and conflicting declared keys of the raw feeds
SELECT 'customers' AS table_name, 'customer_id' AS key_columns,
    (SELECT count(*) FROM customers WHERE customer_id IS NULL) AS null_key_rows,
    (SELECT count(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS duplicate_keys,
    (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS extra_rows,
    (SELECT count(*) FROM (SELECT customer_id FROM (SELECT DISTINCT * FROM customers WHERE customer_id IS NOT NULL) GROUP BY customer_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_id' AS key_columns,
    (SELECT count(*) FROM shop_orders WHERE order_id IS NULL) AS null_key_rows,
    (SELECT count(*) FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS duplicate_keys,
    (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS extra_rows,
    (SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM shop_orders WHERE order_id IS NOT NULL) GROUP BY order_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'order_items' AS table_name, 'order_id,order_item_id' AS key_columns,
    (SELECT count(*) FROM order_items WHERE order_id IS NULL OR order_item_id IS NULL) AS null_key_rows,
    (SELECT count(*) FROM (SELECT order_id, order_item_id FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL GROUP BY order_id, order_item_id HAVING count(*) > 1)) AS duplicate_keys,
    (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL GROUP BY order_id, order_item_id HAVING count(*) > 1)) AS extra_rows,
    (SELECT count(*) FROM (SELECT order_id, order_item_id FROM (SELECT DISTINCT * FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL) GROUP BY order_id, order_item_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id,payment_sequential' AS key_columns,
    (SELECT count(*) FROM order_payments WHERE order_id IS NULL OR payment_sequential IS NULL) AS null_key_rows,
    (SELECT count(*) FROM (SELECT order_id, payment_sequential FROM order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL GROUP BY order_id, payment_sequential HAVING count(*) > 1)) AS duplicate_keys,
    (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL GROUP BY order_id, payment_sequential HAVING count(*) > 1)) AS extra_rows,
    (SELECT count(*) FROM (SELECT order_id, payment_sequential FROM (SELECT DISTINCT * FROM order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL) GROUP BY order_id, payment_sequential HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id,order_id' AS key_columns,
    (SELECT count(*) FROM order_reviews WHERE review_id IS NULL OR order_id IS NULL) AS null_key_rows,
    (SELECT count(*) FROM (SELECT review_id, order_id FROM order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL GROUP BY review_id, order_id HAVING count(*) > 1)) AS duplicate_keys,
    (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL GROUP BY review_id, order_id HAVING count(*) > 1)) AS extra_rows,
    (SELECT count(*) FROM (SELECT review_id, order_id FROM (SELECT DISTINCT * FROM order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL) GROUP BY review_id, order_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS key_columns,
    (SELECT count(*) FROM products WHERE product_id IS NULL) AS null_key_rows,
    (SELECT count(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS duplicate_keys,
    (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS extra_rows,
    (SELECT count(*) FROM (SELECT product_id FROM (SELECT DISTINCT * FROM products WHERE product_id IS NOT NULL) GROUP BY product_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'product_changes' AS table_name, 'change_seq' AS key_columns,
    (SELECT count(*) FROM product_changes WHERE change_seq IS NULL) AS null_key_rows,
    (SELECT count(*) FROM (SELECT change_seq FROM product_changes WHERE change_seq IS NOT NULL GROUP BY change_seq HAVING count(*) > 1)) AS duplicate_keys,
    (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM product_changes WHERE change_seq IS NOT NULL GROUP BY change_seq HAVING count(*) > 1)) AS extra_rows,
    (SELECT count(*) FROM (SELECT change_seq FROM (SELECT DISTINCT * FROM product_changes WHERE change_seq IS NOT NULL) GROUP BY change_seq HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS key_columns,
    (SELECT count(*) FROM sellers WHERE seller_id IS NULL) AS null_key_rows,
    (SELECT count(*) FROM (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1)) AS duplicate_keys,
    (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1)) AS extra_rows,
    (SELECT count(*) FROM (SELECT seller_id FROM (SELECT DISTINCT * FROM sellers WHERE seller_id IS NOT NULL) GROUP BY seller_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name' AS key_columns,
    (SELECT count(*) FROM category_translation WHERE product_category_name IS NULL) AS null_key_rows,
    (SELECT count(*) FROM (SELECT product_category_name FROM category_translation WHERE product_category_name IS NOT NULL GROUP BY product_category_name HAVING count(*) > 1)) AS duplicate_keys,
    (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM category_translation WHERE product_category_name IS NOT NULL GROUP BY product_category_name HAVING count(*) > 1)) AS extra_rows,
    (SELECT count(*) FROM (SELECT product_category_name FROM (SELECT DISTINCT * FROM category_translation WHERE product_category_name IS NOT NULL) GROUP BY product_category_name HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'inventory_snapshots' AS table_name, 'inventory_id' AS key_columns,
    (SELECT count(*) FROM inventory_snapshots WHERE inventory_id IS NULL) AS null_key_rows,
    (SELECT count(*) FROM (SELECT inventory_id FROM inventory_snapshots WHERE inventory_id IS NOT NULL GROUP BY inventory_id HAVING count(*) > 1)) AS duplicate_keys,
    (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM inventory_snapshots WHERE inventory_id IS NOT NULL GROUP BY inventory_id HAVING count(*) > 1)) AS extra_rows,
    (SELECT count(*) FROM (SELECT inventory_id FROM (SELECT DISTINCT * FROM inventory_snapshots WHERE inventory_id IS NOT NULL) GROUP BY inventory_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'marketing_campaigns' AS table_name, 'campaign_id' AS key_columns,
    (SELECT count(*) FROM marketing_campaigns WHERE campaign_id IS NULL) AS null_key_rows,
    (SELECT count(*) FROM (SELECT campaign_id FROM marketing_campaigns WHERE campaign_id IS NOT NULL GROUP BY campaign_id HAVING count(*) > 1)) AS duplicate_keys,
    (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM marketing_campaigns WHERE campaign_id IS NOT NULL GROUP BY campaign_id HAVING count(*) > 1)) AS extra_rows,
    (SELECT count(*) FROM (SELECT campaign_id FROM (SELECT DISTINCT * FROM marketing_campaigns WHERE campaign_id IS NOT NULL) GROUP BY campaign_id HAVING count(*) > 1)) AS conflicting_keys
