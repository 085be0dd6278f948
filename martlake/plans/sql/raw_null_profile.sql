-- raw_null_profile: per-column missing counts of every feed as received (NaN counts as missing)
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) FILTER (WHERE order_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE order_id IS NULL) / count(*) END AS missing_percent FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) FILTER (WHERE customer_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE customer_id IS NULL) / count(*) END AS missing_percent FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) FILTER (WHERE order_status IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE order_status IS NULL) / count(*) END AS missing_percent FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE order_purchase_timestamp IS NULL) / count(*) END AS missing_percent FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_approved_at' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) FILTER (WHERE order_approved_at IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE order_approved_at IS NULL) / count(*) END AS missing_percent FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) / count(*) END AS missing_percent FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_customer_date' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE order_delivered_customer_date IS NULL) / count(*) END AS missing_percent FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) / count(*) END AS missing_percent FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'carrier' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) FILTER (WHERE carrier IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE carrier IS NULL) / count(*) END AS missing_percent FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'shipping_method' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) FILTER (WHERE shipping_method IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE shipping_method IS NULL) / count(*) END AS missing_percent FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) FILTER (WHERE order_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE order_id IS NULL) / count(*) END AS missing_percent FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) FILTER (WHERE order_item_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE order_item_id IS NULL) / count(*) END AS missing_percent FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) FILTER (WHERE product_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE product_id IS NULL) / count(*) END AS missing_percent FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) FILTER (WHERE seller_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE seller_id IS NULL) / count(*) END AS missing_percent FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) FILTER (WHERE shipping_limit_date IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE shipping_limit_date IS NULL) / count(*) END AS missing_percent FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) FILTER (WHERE price IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE price IS NULL) / count(*) END AS missing_percent FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) FILTER (WHERE freight_value IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE freight_value IS NULL) / count(*) END AS missing_percent FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, count(*) AS row_count, CAST(5 AS INTEGER) AS column_count, count(*) FILTER (WHERE order_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE order_id IS NULL) / count(*) END AS missing_percent FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, count(*) AS row_count, CAST(5 AS INTEGER) AS column_count, count(*) FILTER (WHERE payment_sequential IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE payment_sequential IS NULL) / count(*) END AS missing_percent FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, count(*) AS row_count, CAST(5 AS INTEGER) AS column_count, count(*) FILTER (WHERE payment_type IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE payment_type IS NULL) / count(*) END AS missing_percent FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, count(*) AS row_count, CAST(5 AS INTEGER) AS column_count, count(*) FILTER (WHERE payment_installments IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE payment_installments IS NULL) / count(*) END AS missing_percent FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, count(*) AS row_count, CAST(5 AS INTEGER) AS column_count, count(*) FILTER (WHERE payment_value IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE payment_value IS NULL) / count(*) END AS missing_percent FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) FILTER (WHERE review_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE review_id IS NULL) / count(*) END AS missing_percent FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) FILTER (WHERE order_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE order_id IS NULL) / count(*) END AS missing_percent FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) FILTER (WHERE review_score IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE review_score IS NULL) / count(*) END AS missing_percent FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) FILTER (WHERE review_comment_title IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE review_comment_title IS NULL) / count(*) END AS missing_percent FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) FILTER (WHERE review_comment_message IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE review_comment_message IS NULL) / count(*) END AS missing_percent FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) FILTER (WHERE review_creation_date IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE review_creation_date IS NULL) / count(*) END AS missing_percent FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) FILTER (WHERE review_answer_timestamp IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE review_answer_timestamp IS NULL) / count(*) END AS missing_percent FROM order_reviews
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, CAST(15 AS INTEGER) AS column_count, count(*) FILTER (WHERE customer_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE customer_id IS NULL) / count(*) END AS missing_percent FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, count(*) AS row_count, CAST(15 AS INTEGER) AS column_count, count(*) FILTER (WHERE customer_unique_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE customer_unique_id IS NULL) / count(*) END AS missing_percent FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, count(*) AS row_count, CAST(15 AS INTEGER) AS column_count, count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) / count(*) END AS missing_percent FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, count(*) AS row_count, CAST(15 AS INTEGER) AS column_count, count(*) FILTER (WHERE customer_city IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE customer_city IS NULL) / count(*) END AS missing_percent FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, count(*) AS row_count, CAST(15 AS INTEGER) AS column_count, count(*) FILTER (WHERE customer_state IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE customer_state IS NULL) / count(*) END AS missing_percent FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'gender' AS column_name, count(*) AS row_count, CAST(15 AS INTEGER) AS column_count, count(*) FILTER (WHERE gender IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE gender IS NULL) / count(*) END AS missing_percent FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'age' AS column_name, count(*) AS row_count, CAST(15 AS INTEGER) AS column_count, count(*) FILTER (WHERE age IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE age IS NULL) / count(*) END AS missing_percent FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'income_segment' AS column_name, count(*) AS row_count, CAST(15 AS INTEGER) AS column_count, count(*) FILTER (WHERE income_segment IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE income_segment IS NULL) / count(*) END AS missing_percent FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'city' AS column_name, count(*) AS row_count, CAST(15 AS INTEGER) AS column_count, count(*) FILTER (WHERE city IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE city IS NULL) / count(*) END AS missing_percent FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'state' AS column_name, count(*) AS row_count, CAST(15 AS INTEGER) AS column_count, count(*) FILTER (WHERE state IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE state IS NULL) / count(*) END AS missing_percent FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'country' AS column_name, count(*) AS row_count, CAST(15 AS INTEGER) AS column_count, count(*) FILTER (WHERE country IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE country IS NULL) / count(*) END AS missing_percent FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'loyalty_tier' AS column_name, count(*) AS row_count, CAST(15 AS INTEGER) AS column_count, count(*) FILTER (WHERE loyalty_tier IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE loyalty_tier IS NULL) / count(*) END AS missing_percent FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'preferred_channel' AS column_name, count(*) AS row_count, CAST(15 AS INTEGER) AS column_count, count(*) FILTER (WHERE preferred_channel IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE preferred_channel IS NULL) / count(*) END AS missing_percent FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_segment' AS column_name, count(*) AS row_count, CAST(15 AS INTEGER) AS column_count, count(*) FILTER (WHERE customer_segment IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE customer_segment IS NULL) / count(*) END AS missing_percent FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'estimated_clv' AS column_name, count(*) AS row_count, CAST(15 AS INTEGER) AS column_count, count(*) FILTER (WHERE estimated_clv IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE estimated_clv IS NULL) / count(*) END AS missing_percent FROM customers
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) AS row_count, CAST(20 AS INTEGER) AS column_count, count(*) FILTER (WHERE product_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE product_id IS NULL) / count(*) END AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, count(*) AS row_count, CAST(20 AS INTEGER) AS column_count, count(*) FILTER (WHERE product_category_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE product_category_name IS NULL) / count(*) END AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, count(*) AS row_count, CAST(20 AS INTEGER) AS column_count, count(*) FILTER (WHERE product_name_lenght IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE product_name_lenght IS NULL) / count(*) END AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, count(*) AS row_count, CAST(20 AS INTEGER) AS column_count, count(*) FILTER (WHERE product_description_lenght IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE product_description_lenght IS NULL) / count(*) END AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, count(*) AS row_count, CAST(20 AS INTEGER) AS column_count, count(*) FILTER (WHERE product_photos_qty IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE product_photos_qty IS NULL) / count(*) END AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, count(*) AS row_count, CAST(20 AS INTEGER) AS column_count, count(*) FILTER (WHERE product_weight_g IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE product_weight_g IS NULL) / count(*) END AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, count(*) AS row_count, CAST(20 AS INTEGER) AS column_count, count(*) FILTER (WHERE product_length_cm IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE product_length_cm IS NULL) / count(*) END AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, count(*) AS row_count, CAST(20 AS INTEGER) AS column_count, count(*) FILTER (WHERE product_height_cm IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE product_height_cm IS NULL) / count(*) END AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, count(*) AS row_count, CAST(20 AS INTEGER) AS column_count, count(*) FILTER (WHERE product_width_cm IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE product_width_cm IS NULL) / count(*) END AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'sku' AS column_name, count(*) AS row_count, CAST(20 AS INTEGER) AS column_count, count(*) FILTER (WHERE sku IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE sku IS NULL) / count(*) END AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'brand' AS column_name, count(*) AS row_count, CAST(20 AS INTEGER) AS column_count, count(*) FILTER (WHERE brand IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE brand IS NULL) / count(*) END AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'collection' AS column_name, count(*) AS row_count, CAST(20 AS INTEGER) AS column_count, count(*) FILTER (WHERE collection IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE collection IS NULL) / count(*) END AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'material' AS column_name, count(*) AS row_count, CAST(20 AS INTEGER) AS column_count, count(*) FILTER (WHERE material IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE material IS NULL) / count(*) END AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'color' AS column_name, count(*) AS row_count, CAST(20 AS INTEGER) AS column_count, count(*) FILTER (WHERE color IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE color IS NULL) / count(*) END AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'size' AS column_name, count(*) AS row_count, CAST(20 AS INTEGER) AS column_count, count(*) FILTER (WHERE size IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE size IS NULL) / count(*) END AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'supplier' AS column_name, count(*) AS row_count, CAST(20 AS INTEGER) AS column_count, count(*) FILTER (WHERE supplier IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE supplier IS NULL) / count(*) END AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'cost_price' AS column_name, count(*) AS row_count, CAST(20 AS INTEGER) AS column_count, count(*) FILTER (WHERE cost_price IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE cost_price IS NULL) / count(*) END AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'mrp' AS column_name, count(*) AS row_count, CAST(20 AS INTEGER) AS column_count, count(*) FILTER (WHERE mrp IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE mrp IS NULL) / count(*) END AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'launch_date' AS column_name, count(*) AS row_count, CAST(20 AS INTEGER) AS column_count, count(*) FILTER (WHERE launch_date IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE launch_date IS NULL) / count(*) END AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_status' AS column_name, count(*) AS row_count, CAST(20 AS INTEGER) AS column_count, count(*) FILTER (WHERE product_status IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE product_status IS NULL) / count(*) END AS missing_percent FROM products
UNION ALL
SELECT 'product_changes' AS table_name, 'change_seq' AS column_name, count(*) AS row_count, CAST(9 AS INTEGER) AS column_count, count(*) FILTER (WHERE change_seq IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE change_seq IS NULL) / count(*) END AS missing_percent FROM product_changes
UNION ALL
SELECT 'product_changes' AS table_name, 'product_id' AS column_name, count(*) AS row_count, CAST(9 AS INTEGER) AS column_count, count(*) FILTER (WHERE product_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE product_id IS NULL) / count(*) END AS missing_percent FROM product_changes
UNION ALL
SELECT 'product_changes' AS table_name, 'sku' AS column_name, count(*) AS row_count, CAST(9 AS INTEGER) AS column_count, count(*) FILTER (WHERE sku IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE sku IS NULL) / count(*) END AS missing_percent FROM product_changes
UNION ALL
SELECT 'product_changes' AS table_name, 'brand' AS column_name, count(*) AS row_count, CAST(9 AS INTEGER) AS column_count, count(*) FILTER (WHERE brand IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE brand IS NULL) / count(*) END AS missing_percent FROM product_changes
UNION ALL
SELECT 'product_changes' AS table_name, 'collection' AS column_name, count(*) AS row_count, CAST(9 AS INTEGER) AS column_count, count(*) FILTER (WHERE collection IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE collection IS NULL) / count(*) END AS missing_percent FROM product_changes
UNION ALL
SELECT 'product_changes' AS table_name, 'cost_price' AS column_name, count(*) AS row_count, CAST(9 AS INTEGER) AS column_count, count(*) FILTER (WHERE cost_price IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE cost_price IS NULL) / count(*) END AS missing_percent FROM product_changes
UNION ALL
SELECT 'product_changes' AS table_name, 'mrp' AS column_name, count(*) AS row_count, CAST(9 AS INTEGER) AS column_count, count(*) FILTER (WHERE mrp IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE mrp IS NULL) / count(*) END AS missing_percent FROM product_changes
UNION ALL
SELECT 'product_changes' AS table_name, 'product_status' AS column_name, count(*) AS row_count, CAST(9 AS INTEGER) AS column_count, count(*) FILTER (WHERE product_status IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE product_status IS NULL) / count(*) END AS missing_percent FROM product_changes
UNION ALL
SELECT 'product_changes' AS table_name, 'changed_at' AS column_name, count(*) AS row_count, CAST(9 AS INTEGER) AS column_count, count(*) FILTER (WHERE changed_at IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE changed_at IS NULL) / count(*) END AS missing_percent FROM product_changes
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, count(*) AS row_count, CAST(4 AS INTEGER) AS column_count, count(*) FILTER (WHERE seller_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE seller_id IS NULL) / count(*) END AS missing_percent FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, count(*) AS row_count, CAST(4 AS INTEGER) AS column_count, count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) / count(*) END AS missing_percent FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, count(*) AS row_count, CAST(4 AS INTEGER) AS column_count, count(*) FILTER (WHERE seller_city IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE seller_city IS NULL) / count(*) END AS missing_percent FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, count(*) AS row_count, CAST(4 AS INTEGER) AS column_count, count(*) FILTER (WHERE seller_state IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE seller_state IS NULL) / count(*) END AS missing_percent FROM sellers
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, count(*) AS row_count, CAST(5 AS INTEGER) AS column_count, count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) / count(*) END AS missing_percent FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, count(*) AS row_count, CAST(5 AS INTEGER) AS column_count, count(*) FILTER (WHERE geolocation_lat IS NULL OR isnan(geolocation_lat)) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE geolocation_lat IS NULL OR isnan(geolocation_lat)) / count(*) END AS missing_percent FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, count(*) AS row_count, CAST(5 AS INTEGER) AS column_count, count(*) FILTER (WHERE geolocation_lng IS NULL OR isnan(geolocation_lng)) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE geolocation_lng IS NULL OR isnan(geolocation_lng)) / count(*) END AS missing_percent FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, count(*) AS row_count, CAST(5 AS INTEGER) AS column_count, count(*) FILTER (WHERE geolocation_city IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE geolocation_city IS NULL) / count(*) END AS missing_percent FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, count(*) AS row_count, CAST(5 AS INTEGER) AS column_count, count(*) FILTER (WHERE geolocation_state IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE geolocation_state IS NULL) / count(*) END AS missing_percent FROM geolocation
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name' AS column_name, count(*) AS row_count, CAST(2 AS INTEGER) AS column_count, count(*) FILTER (WHERE product_category_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE product_category_name IS NULL) / count(*) END AS missing_percent FROM category_translation
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name_english' AS column_name, count(*) AS row_count, CAST(2 AS INTEGER) AS column_count, count(*) FILTER (WHERE product_category_name_english IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE product_category_name_english IS NULL) / count(*) END AS missing_percent FROM category_translation
UNION ALL
SELECT 'inventory_snapshots' AS table_name, 'inventory_id' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) FILTER (WHERE inventory_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE inventory_id IS NULL) / count(*) END AS missing_percent FROM inventory_snapshots
UNION ALL
SELECT 'inventory_snapshots' AS table_name, 'product_id' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) FILTER (WHERE product_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE product_id IS NULL) / count(*) END AS missing_percent FROM inventory_snapshots
UNION ALL
SELECT 'inventory_snapshots' AS table_name, 'warehouse_id' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) FILTER (WHERE warehouse_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE warehouse_id IS NULL) / count(*) END AS missing_percent FROM inventory_snapshots
UNION ALL
SELECT 'inventory_snapshots' AS table_name, 'warehouse_name' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) FILTER (WHERE warehouse_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE warehouse_name IS NULL) / count(*) END AS missing_percent FROM inventory_snapshots
UNION ALL
SELECT 'inventory_snapshots' AS table_name, 'snapshot_date' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) FILTER (WHERE snapshot_date IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE snapshot_date IS NULL) / count(*) END AS missing_percent FROM inventory_snapshots
UNION ALL
SELECT 'inventory_snapshots' AS table_name, 'received_stock' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) FILTER (WHERE received_stock IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE received_stock IS NULL) / count(*) END AS missing_percent FROM inventory_snapshots
UNION ALL
SELECT 'inventory_snapshots' AS table_name, 'sold_stock' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) FILTER (WHERE sold_stock IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE sold_stock IS NULL) / count(*) END AS missing_percent FROM inventory_snapshots
UNION ALL
SELECT 'inventory_snapshots' AS table_name, 'damaged_stock' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) FILTER (WHERE damaged_stock IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE damaged_stock IS NULL) / count(*) END AS missing_percent FROM inventory_snapshots
UNION ALL
SELECT 'inventory_snapshots' AS table_name, 'closing_stock' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) FILTER (WHERE closing_stock IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE closing_stock IS NULL) / count(*) END AS missing_percent FROM inventory_snapshots
UNION ALL
SELECT 'inventory_snapshots' AS table_name, 'reorder_level' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) FILTER (WHERE reorder_level IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE reorder_level IS NULL) / count(*) END AS missing_percent FROM inventory_snapshots
UNION ALL
SELECT 'marketing_campaigns' AS table_name, 'campaign_id' AS column_name, count(*) AS row_count, CAST(11 AS INTEGER) AS column_count, count(*) FILTER (WHERE campaign_id IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE campaign_id IS NULL) / count(*) END AS missing_percent FROM marketing_campaigns
UNION ALL
SELECT 'marketing_campaigns' AS table_name, 'campaign_name' AS column_name, count(*) AS row_count, CAST(11 AS INTEGER) AS column_count, count(*) FILTER (WHERE campaign_name IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE campaign_name IS NULL) / count(*) END AS missing_percent FROM marketing_campaigns
UNION ALL
SELECT 'marketing_campaigns' AS table_name, 'channel' AS column_name, count(*) AS row_count, CAST(11 AS INTEGER) AS column_count, count(*) FILTER (WHERE channel IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE channel IS NULL) / count(*) END AS missing_percent FROM marketing_campaigns
UNION ALL
SELECT 'marketing_campaigns' AS table_name, 'campaign_type' AS column_name, count(*) AS row_count, CAST(11 AS INTEGER) AS column_count, count(*) FILTER (WHERE campaign_type IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE campaign_type IS NULL) / count(*) END AS missing_percent FROM marketing_campaigns
UNION ALL
SELECT 'marketing_campaigns' AS table_name, 'start_date' AS column_name, count(*) AS row_count, CAST(11 AS INTEGER) AS column_count, count(*) FILTER (WHERE start_date IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE start_date IS NULL) / count(*) END AS missing_percent FROM marketing_campaigns
UNION ALL
SELECT 'marketing_campaigns' AS table_name, 'end_date' AS column_name, count(*) AS row_count, CAST(11 AS INTEGER) AS column_count, count(*) FILTER (WHERE end_date IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE end_date IS NULL) / count(*) END AS missing_percent FROM marketing_campaigns
UNION ALL
SELECT 'marketing_campaigns' AS table_name, 'daily_spend' AS column_name, count(*) AS row_count, CAST(11 AS INTEGER) AS column_count, count(*) FILTER (WHERE daily_spend IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE daily_spend IS NULL) / count(*) END AS missing_percent FROM marketing_campaigns
UNION ALL
SELECT 'marketing_campaigns' AS table_name, 'impressions' AS column_name, count(*) AS row_count, CAST(11 AS INTEGER) AS column_count, count(*) FILTER (WHERE impressions IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE impressions IS NULL) / count(*) END AS missing_percent FROM marketing_campaigns
UNION ALL
SELECT 'marketing_campaigns' AS table_name, 'clicks' AS column_name, count(*) AS row_count, CAST(11 AS INTEGER) AS column_count, count(*) FILTER (WHERE clicks IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE clicks IS NULL) / count(*) END AS missing_percent FROM marketing_campaigns
UNION ALL
SELECT 'marketing_campaigns' AS table_name, 'conversions' AS column_name, count(*) AS row_count, CAST(11 AS INTEGER) AS column_count, count(*) FILTER (WHERE conversions IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE conversions IS NULL) / count(*) END AS missing_percent FROM marketing_campaigns
UNION ALL
SELECT 'marketing_campaigns' AS table_name, 'revenue_generated' AS column_name, count(*) AS row_count, CAST(11 AS INTEGER) AS column_count, count(*) FILTER (WHERE revenue_generated IS NULL) AS missing_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE revenue_generated IS NULL) / count(*) END AS missing_percent FROM marketing_campaigns
