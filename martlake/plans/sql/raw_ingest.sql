-- raw_ingest: rows, columns and distinct rows of each feed
SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS row_count, CAST(10 AS INTEGER) AS column_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS distinct_row_count
UNION ALL
SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items) AS row_count, CAST(7 AS INTEGER) AS column_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS distinct_row_count
UNION ALL
SELECT 'order_payments' AS table_name, (SELECT count(*) FROM order_payments) AS row_count, CAST(5 AS INTEGER) AS column_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS distinct_row_count
UNION ALL
SELECT 'order_reviews' AS table_name, (SELECT count(*) FROM order_reviews) AS row_count, CAST(7 AS INTEGER) AS column_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS distinct_row_count
UNION ALL
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS row_count, CAST(15 AS INTEGER) AS column_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS distinct_row_count
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS row_count, CAST(20 AS INTEGER) AS column_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS distinct_row_count
UNION ALL
SELECT 'product_changes' AS table_name, (SELECT count(*) FROM product_changes) AS row_count, CAST(9 AS INTEGER) AS column_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM product_changes)) AS distinct_row_count
UNION ALL
SELECT 'sellers' AS table_name, (SELECT count(*) FROM sellers) AS row_count, CAST(4 AS INTEGER) AS column_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS distinct_row_count
UNION ALL
SELECT 'geolocation' AS table_name, (SELECT count(*) FROM geolocation) AS row_count, CAST(5 AS INTEGER) AS column_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS distinct_row_count
UNION ALL
SELECT 'category_translation' AS table_name, (SELECT count(*) FROM category_translation) AS row_count, CAST(2 AS INTEGER) AS column_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation)) AS distinct_row_count
UNION ALL
SELECT 'inventory_snapshots' AS table_name, (SELECT count(*) FROM inventory_snapshots) AS row_count, CAST(10 AS INTEGER) AS column_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory_snapshots)) AS distinct_row_count
UNION ALL
SELECT 'marketing_campaigns' AS table_name, (SELECT count(*) FROM marketing_campaigns) AS row_count, CAST(11 AS INTEGER) AS column_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM marketing_campaigns)) AS distinct_row_count
